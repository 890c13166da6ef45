"""URL filtering with allowlist/blocklist rules and association rules mined from labelled URLs.

Uses only the DataFrame API and MLlib's FP-growth, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnshed.operators.partitioning import join_lookup, get_shuffle_partitions
from burnshed.workspace import (
    make_unique_path,
    materialize,
    materialize_with_metrics,
    write_and_reload,
    temporary_stages,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_BASKETS_PER_ROW = 100_000
# FP-growth enumerates every frequent subset of a basket, so baskets longer than this are first split by prefix.
_BASKET_TOKENS = 8
# Standard normal quantile for a one-sided 95% confidence bound.
_CONFIDENCE_Z_SCORE = 1.645


class UrlListRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Support and confidence thresholds for association rule mining.

    A rule must match at least a ``min_support`` fraction of the blocked URLs, and no fewer than ``min_urls`` of them.
    At least a ``min_confidence`` fraction of the labelled URLs it matches must be blocked. The Wilson lower bound on
    that fraction must also reach ``sure_confidence``, which prevents spurious rules from small samples.
    """

    min_support: float = 0.01
    min_urls: int = 3
    min_confidence: float = 0.95
    sure_confidence: float = 0.75

    def needed(self, total_blocked: int) -> float:
        """Return the minimum number of blocked URLs that a rule must match."""
        wilson_min_count = (
            _CONFIDENCE_Z_SCORE**2 * self.sure_confidence / (1 - self.sure_confidence)
        )
        return max(self.min_urls, self.min_support * total_blocked, wilson_min_count)

    def is_confident(self) -> Column:
        """Return a predicate for whether the ``blocked`` and ``urls`` counts meet both confidence thresholds."""
        blocked_count = F.col("blocked")
        url_count = F.col("urls")
        z_squared = _CONFIDENCE_Z_SCORE**2
        margin = _CONFIDENCE_Z_SCORE * F.sqrt(
            blocked_count / url_count * (url_count - blocked_count) + z_squared / 4
        )
        lower_bound = (blocked_count + z_squared / 2 - margin) / (url_count + z_squared)
        return (blocked_count / url_count >= self.min_confidence) & (
            lower_bound >= self.sure_confidence
        )


def apply_url_list_rules(pages: DataFrame, rules: Sequence[UrlListRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or has no ``://`` gets an empty host
    and path. If no rule matches, ``rule`` and ``verdict`` are null. Block rules take precedence at equal length.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [F.lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    ):
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        match_exprs.append(F.when(is_match, rule_struct))
    longest_match = F.coalesce(*match_exprs)
    url_parts = {
        "host": F.translate(
            _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
        ),
        "path": _extract_url_part(2),
    }
    return pages.withColumns(url_parts).withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def mine_block_rules(
    labelled_df: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules that predict the boolean ``blocked`` label from the tokens of ``url``.

    Returns each rule's sorted ``tokens``, its rarest token as ``anchor``, its ``support`` and its ``confidence``.
    Supersets of other rules are pruned. In multi-token rules, tokens that always co-occur form an equivalence class
    represented by its first member. ``classes`` lists each token's class; a URL needs any one member of each to match.
    Rows with a null URL or label are ignored, URLs are deduplicated, and a URL with both labels counts as blocked.
    Returns no rules if there are no blocked URLs.
    """
    spark = labelled_df.sparkSession
    urls_df = (
        labelled_df.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.bool_or("blocked").alias("blocked"))
    )
    patterns_df = urls_df.groupBy(url_tokens().alias("found")).agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")
    )
    sum_exprs = F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked")
    with temporary_stages(spark):
        patterns_df, metrics = materialize_with_metrics(
            patterns_df, blocked=F.sum("blocked")
        )
        total_blocked = max(metrics["blocked"] or 0, settings.min_urls)
        min_count = settings.needed(total_blocked)
        occurrence_hash = F.bit_xor(F.xxhash64("found")).alias("places")
        tokens_df = (
            patterns_df.withColumn("token", F.explode("found"))
            .groupBy("token")
            .agg(*sum_exprs, occurrence_hash)
        )
        tokens_df = materialize(tokens_df.where(F.col("blocked") >= min_count))
        # Single-token rules need no further mining, and tokens that always co-occur yield equivalent rules.
        # Mining one token per equivalence class stops FP-growth from enumerating every subset of a long URL pattern.
        is_confident = settings.is_confident()
        singletons_df = tokens_df.where(is_confident).select(
            F.array("token").alias("tokens"), F.col("token").alias("anchor")
        )
        members = F.sort_array(F.collect_list("token")).alias("members")
        classes_df = (
            tokens_df.where(~is_confident)
            .groupBy("places", "urls")
            .agg(F.min("token").alias("token"), members)
        )
        candidates_df = materialize(
            singletons_df.unionByName(
                _find_frequent_itemsets(patterns_df, classes_df, min_count, settings)
            )
        )

        counts_df = (
            _match_rules(patterns_df, candidates_df)
            .groupBy("tokens", "anchor")
            .agg(*sum_exprs)
        )
        rule_metrics = {
            "support": F.col("blocked") / total_blocked,
            "confidence": F.col("blocked") / F.col("urls"),
        }
        rules_df = counts_df.where((F.col("blocked") >= min_count) & is_confident)
        rules_df = materialize(
            rules_df.withColumns(rule_metrics).drop("urls", "blocked")
        )
        supersets_df = _match_rules(
            rules_df.select(F.col("tokens").alias("found")), rules_df
        ).where(F.size("found") > F.size("tokens"))
        minimal_rules_df = rules_df.join(
            supersets_df.select(F.col("found").alias("tokens")), "tokens", "anti"
        )
        return write_and_reload(
            _with_token_classes(minimal_rules_df, classes_df),
            make_unique_path(spark, "url-rules"),
        )


def filter_urls(
    pages: DataFrame, list_rules: Sequence[UrlListRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Classify each page by the longest matching list rule, else ``block`` if a mined rule matches, else ``allow``.

    For every input row, including duplicates, returns ``page_id``, ``host``, ``path``, the list ``rule`` or null,
    ``verdict``, the URL tokens matching the highest-confidence mined rule as ``mined_rule``, and its ``confidence``.
    Null URLs are allowed, empty input yields no rows, and other input columns are ignored.
    """
    classified_df = apply_url_list_rules(
        pages.select("page_id", "url"), list_rules
    ).withColumn("found", url_tokens())
    best_rule = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    matches_df = materialize(
        _match_rules_by_class(classified_df.select("found").distinct(), mined_rules_df)
        .groupBy("found")
        .agg(best_rule)
    )
    return join_lookup(
        classified_df, matches_df, ["found"], ["page_id"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(
            "verdict", F.when(F.isnull("mined"), "allow").otherwise("block")
        ).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def url_tokens() -> Column:
    """Split ``url`` into sorted, distinct, lowercase letter tokens prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group_index: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group_index)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part(1, "host:"),
                tokenize_part(2, "path:"),
                tokenize_part(3, "query:"),
            )
        )
    )


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", _URL_PARTS_PATTERN, group_index), F.lit("")
    )


def _find_frequent_itemsets(
    patterns_df: DataFrame,
    tokens_df: DataFrame,
    min_count: float,
    settings: MiningSettings,
) -> DataFrame:
    """Find candidate minimal rules matching at least ``min_count`` blocked URLs, as ``tokens`` and their ``anchor``.

    FP-growth mines each prefix's *conditional pattern base*: the subsequent tokens of the URLs containing that prefix.
    Starting from the empty prefix, a base with long baskets is replaced by the bases of its one-token extensions.
    """

    def extract_token(item: Column) -> Column:
        return F.substring_index(item, " ", -1)

    # Prefix each token with its zero-padded count so that the smallest item in an itemset is also the rarest.
    items_df = tokens_df.selectExpr(
        "token", "format_string('%019d %s', urls, token) AS item"
    )
    exploded_df = patterns_df.selectExpr(
        "xxhash64(found) AS key", "urls", "blocked", "explode(found) AS token"
    )
    bases_df = _build_baskets(
        join_lookup(exploded_df, items_df, ["token"], ["key"]).withColumn(
            "prefix", F.lit("")
        )
    )
    short_base_dfs, rule_dfs = [], []
    while True:
        is_long = F.expr(f"blocked > 0 AND size(items) > {_BASKET_TOKENS}")
        bases_df, metrics = materialize_with_metrics(bases_df, long=F.count_if(is_long))
        if not metrics["long"]:
            break
        prefixes_df = bases_df.groupBy("prefix").agg(
            F.bool_or(is_long).alias("is_long"), F.sum("urls").alias("prefix_urls")
        )
        bases_df = join_lookup(bases_df, materialize(prefixes_df), ["prefix"], ["key"])
        short_base_dfs.append(
            bases_df.where("NOT is_long").drop("is_long", "prefix_urls")
        )
        rules_df, bases_df = _extend_prefixes(
            bases_df.where("is_long"), min_count, settings
        )
        rule_dfs.append(rules_df)
    itemsets_df = _run_fp_growth(
        reduce(DataFrame.unionByName, short_base_dfs, bases_df), min_count
    )
    itemset = F.array_remove(F.split("prefix", "/"), "")
    return reduce(DataFrame.union, rule_dfs, itemsets_df).select(
        F.sort_array(F.transform(itemset, extract_token)).alias("tokens"),
        extract_token(F.array_min(itemset)).alias("anchor"),
    )


def _build_baskets(exploded_df: DataFrame) -> DataFrame:
    return exploded_df.groupBy("prefix", "key", "urls", "blocked").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _extend_prefixes(
    bases_df: DataFrame, min_count: float, settings: MiningSettings
) -> tuple[DataFrame, DataFrame]:
    """Extend each prefix by one item. Return the extensions that are rules, and the pattern bases of the rest.

    A minimal rule cannot contain another rule or an item that does not narrow its prefix's URLs, so both are pruned.
    """
    exploded_df = bases_df.withColumn("item", F.explode("items")).drop("items")
    extended_prefix = F.concat_ws("/", "prefix", "item")
    counts_df = exploded_df.groupBy("prefix", "item", "prefix_urls").agg(
        *(F.sum(c).alias(c) for c in ("urls", "blocked"))
    )
    candidates_df = materialize(
        counts_df.where(
            (F.col("blocked") >= min_count) & (F.col("urls") < F.col("prefix_urls"))
        )
    )
    low_confidence_df = candidates_df.where(~settings.is_confident()).select(
        "prefix", "item"
    )
    extended_bases_df = (
        _build_baskets(
            join_lookup(exploded_df, low_confidence_df, ["prefix", "item"], ["key"])
        )
        .selectExpr("*", "posexplode(items) AS (place, item)")
        .withColumns(
            {
                "prefix": extended_prefix,
                "items": F.expr("slice(items, place + 2, size(items))"),
            }
        )
    )
    rules_df = candidates_df.where(settings.is_confident()).select(extended_prefix)
    return rules_df, extended_bases_df.drop("place", "item")


def _run_fp_growth(bases_df: DataFrame, min_count: float) -> DataFrame:
    """Mine the frequent itemsets of all pattern bases in one FP-growth run by tagging each item with its prefix."""
    baskets_df, metrics = materialize_with_metrics(
        bases_df.where("blocked > 0").selectExpr(
            "*", f"explode(sequence(0, blocked - 1, {_BASKETS_PER_ROW})) AS first"
        ),
        baskets=F.expr("sum(if(first = 0, blocked, 0))"),
    )
    # FP-growth does not support weights, so replicate each pattern per blocked URL. Repartition first to avoid skew.
    baskets_df = baskets_df.repartition("key", "first").selectExpr(
        "transform(items, item -> concat(prefix, '/', item)) AS items",
        f"explode(sequence(first + 1, least(first + {_BASKETS_PER_ROW}, blocked)))",
    )
    min_support = min_count / max(metrics["baskets"] or 0, min_count)
    fp_growth = FPGrowth(
        minSupport=min_support * (1 - 1e-12),
        numPartitions=get_shuffle_partitions(bases_df),
    )
    remaining_items_sql = "transform(slice(items, 2, size(items)), item -> substring_index(item, '/', -1))"
    return fp_growth.fit(baskets_df).freqItemsets.selectExpr(
        f"concat_ws('/', items[0], {remaining_items_sql}) AS prefix"
    )


def _with_token_classes(rules_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add ``classes``, the equivalence class of each rule token. Tokens not in ``classes_df`` get a singleton class."""
    exploded_df = rules_df.withColumn("token", F.explode("tokens"))
    exploded_df = join_lookup(
        exploded_df,
        classes_df.select("token", "members"),
        ["token"],
        ["tokens"],
        "left",
    )
    members = F.coalesce("members", F.array("token"))
    return exploded_df.groupBy(*rules_df.columns).agg(
        F.sort_array(F.collect_list(members)).alias("classes")
    )


def _match_rules_by_class(patterns_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join patterns to rules where ``found`` has a member of every class, returning those members as ``tokens``."""
    classes_df = rules_df.select(F.explode("classes").alias("members")).distinct()
    representatives_df = materialize(
        classes_df.selectExpr("members[0] AS leader", "explode(members) AS token")
    )
    exploded_df = patterns_df.selectExpr("found AS pattern", "explode(found) AS token")
    canonical_df = (
        join_lookup(exploded_df, representatives_df, ["token"], ["pattern"])
        .groupBy("pattern", "leader")
        .agg(F.min("token").alias("token"))
        .groupBy("pattern")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("leader", "token"))).alias("own")
        )
        .withColumn("found", F.sort_array(F.map_keys("own")))
    )
    matched_tokens = F.sort_array(
        F.transform("tokens", lambda representative: F.col("own")[representative])
    )
    return _match_rules(canonical_df, rules_df.drop("classes")).select(
        F.col("pattern").alias("found"),
        matched_tokens.alias("tokens"),
        "support",
        "confidence",
    )


def _match_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join rows to the rules whose ``tokens`` are a subset of ``found``, using an inverted index on ``anchor``."""
    probe_df = df.withColumn("anchor", F.explode("found"))
    return join_lookup(probe_df, rules_df, ["anchor"], ["found"]).where(
        F.size(F.array_except("tokens", "found")) == 0
    )
