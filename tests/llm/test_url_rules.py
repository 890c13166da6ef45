import random
import re
from itertools import combinations

import pytest

from burnshed.llm.queries import URL_LIST_RULES, url_verdicts
from burnshed.llm.statements import LISTED_URL_VERDICTS_SQL
from burnshed.llm.url_rules import (
    UrlListRule,
    MiningSettings,
    filter_urls,
    mine_block_rules,
    apply_url_list_rules,
)
from tests.helpers import assert_frames_equal, make_df, to_pandas
from tests.llm.samples import rows_of

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(count, seed):
    """Yield (url, blocked) pairs, blocking casino hosts and paths that contain both "free" and "prize"."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki"])
        path = rng.sample(["free", "prize", "story", "help", "list"], 2)
        yield f"https://{host}.example/{'/'.join(path)}/{i}", host == "casino" or set(
            path
        ) == {"free", "prize"}


def tokenize_url(url):
    host, path = re.fullmatch("https://([^/]*)(.*)", url).groups()
    return {
        f"{prefix}:{word}"
        for prefix, part in (("host", host), ("path", path))
        for word in re.findall("[a-z]+", part)
    }


@pytest.fixture(scope="module")
def mined(spark):
    labelled = [
        *make_labelled_urls(400, 0),
        *make_labelled_urls(50, 0),
        (None, True),
        ("https://wiki.example/help", None),
    ]
    return mine_block_rules(
        make_df(spark, labelled, LABELLED_URLS_SCHEMA), MiningSettings(min_support=0.05)
    )


def test_mined_rules_match_brute_force(mined):
    baskets = [
        (tokenize_url(url), blocked) for url, blocked in make_labelled_urls(400, 0)
    ]
    total_blocked = sum(blocked for _, blocked in baskets)
    expected = {}
    for size in range(1, 5):
        for rule in combinations(
            sorted(set().union(*(tokens for tokens, _ in baskets))), size
        ):
            labels = [blocked for tokens, blocked in baskets if tokens >= set(rule)]
            is_minimal = not any(
                set(existing_rule) < set(rule) for existing_rule in expected
            )
            if (
                is_minimal
                and sum(labels) >= 0.05 * total_blocked
                and sum(labels) >= 0.95 * len(labels)
            ):
                expected[rule] = (
                    sum(labels) / total_blocked,
                    sum(labels) / len(labels),
                )
    assert {
        tuple(row["tokens"]): (row["support"], row["confidence"])
        for row in rows_of(mined)
    } == expected
    assert set(expected) == {("host:casino",), ("path:free", "path:prize")}


def test_mined_rules_classify_unseen_urls_without_python_udfs(
    spark, mined, cluster_sized
):
    unseen = list(make_labelled_urls(200, 1))
    pages = make_df(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(unseen)],
        "page_id bigint, url string",
    )
    verdicts_df = filter_urls(
        pages, [UrlListRule("allow", "casino.example", "/help")], mined
    )
    blocked_ids = {
        row["page_id"] for row in rows_of(verdicts_df) if row["verdict"] == "block"
    }
    assert blocked_ids == {
        n
        for n, (url, blocked) in enumerate(unseen)
        if blocked and "casino.example/help" not in url
    }
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_long_frequent_pattern_does_not_enumerate_all_subsets(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    labelled = [(f"http://spam.example/{path}/{i}", True) for i in range(10)]
    labelled += [(f"http://ham.example/{path}", False), ("http://spam.example/", False)]
    assert [
        row["tokens"]
        for row in rows_of(
            mine_block_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
        )
    ] == [["host:spam", "path:aa"]]


def test_slug_with_individually_allowed_words_yields_only_pair_rules(spark):
    slug = [first + second for first in "abcde" for second in "abcdefgh"]
    labelled = [(f"http://site.example/{'-'.join(slug)}/{i}", True) for i in range(12)]
    labelled += [(f"http://site.example/{word}", False) for word in slug]
    rules = sorted(
        tuple(row["tokens"])
        for row in rows_of(
            mine_block_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
        )
    )
    assert rules == list(combinations([f"path:{word}" for word in slug], 2))


def test_splitting_long_baskets_preserves_all_rules(spark, monkeypatch):
    # Generate ten synthetic URLs per subset of eight words. Three itemsets of different sizes mark a URL as blocked.
    blocked_itemsets = [set("ab"), set("cde"), set("bfgh")]
    paths = [words for size in range(9) for words in combinations("abcdefgh", size)]
    labelled = [
        (
            f"http://site.example/{'/'.join(path)}/{i}",
            any(rule <= set(path) for rule in blocked_itemsets),
        )
        for path in paths
        for i in range(10)
    ]
    monkeypatch.setattr("burnshed.llm.url_rules._BASKET_TOKENS", 5)
    rules = sorted(
        row["tokens"]
        for row in rows_of(
            mine_block_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
        )
    )
    assert rules == sorted(
        sorted(f"path:{word}" for word in rule) for rule in blocked_itemsets
    )


def test_rule_requires_minimum_url_count(spark):
    labelled = [
        (f"http://{host}.example/{n}", True)
        for host, count in (("few", 4), ("many", 9))
        for n in range(count)
    ]
    rules = mine_block_rules(
        make_df(
            spark, [*labelled, ("http://good.example/", False)], LABELLED_URLS_SCHEMA
        )
    )
    assert [row["tokens"] for row in rows_of(rules)] == [["host:many"]]


def test_always_cooccurring_tokens_also_trigger_rules_separately(spark):
    # These URLs are synthetic test data.
    labelled = [(f"http://junk.spam.example/aa/bb/cc/{i}", True) for i in range(10)]
    labelled += [
        ("http://ham.example/aa/bb/cc", False),
        ("http://junk.spam.example/", False),
    ]
    cases = {
        f"http://{host}.example/{word}": ("block", f"host:{host} path:{word}")
        for host in ("junk", "spam")
        for word in ("aa", "bb", "cc")
    }
    cases["http://spam.example/cc/bb"] = ("block", "host:spam path:bb")
    cases |= dict.fromkeys(
        ["http://ham.example/bb/cc", "http://junk.spam.example/dd"], ("allow", None)
    )
    pages = make_df(spark, list(enumerate(cases)), "page_id bigint, url string")
    verdicts_df = filter_urls(
        pages, [], mine_block_rules(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
    ).orderBy("page_id")
    assert [
        (row["verdict"], row["mined_rule"]) for row in rows_of(verdicts_df)
    ] == list(cases.values())


def test_list_rules_handle_edge_case_urls(spark, mined):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG/Es/?a=/b#c": (
            "www.Éxample.org",
            "/Es/",
            "org/",
            "allow",
        ),
        "http://a.example.org/es/1": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://example.org/en/12#x://y": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        "http://a.com?x=/de/": ("a.com", "", None, "allow"),
        "http://casino.example/"
        + "a/" * 50_000: ("casino.example", "/" + "a/" * 50_000, None, "block"),
    }
    urls = [*cases, "http://example.org"]
    pages = make_df(
        spark,
        [(None, url, "", "", "") for url in urls],
        "page_id long, url string, host string, found string, rule string",
    )
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows_of(filter_urls(pages, URL_LIST_RULES, mined))
    ]
    assert sorted(actual, key=str) == sorted((cases[url] for url in urls), key=str)


def test_tie_between_list_rules_resolves_to_block(spark):
    rules = [UrlListRule("allow", "a.org", "/"), UrlListRule("block", "org", "/xy")]
    assert (
        apply_url_list_rules(
            make_df(spark, [("http://a.org/xyz",)], "url string"), rules
        )
        .first()
        .verdict
        == "block"
    )


def test_handles_empty_input(spark):
    rules = mine_block_rules(make_df(spark, [], LABELLED_URLS_SCHEMA))
    assert (
        rules.count()
        == filter_urls(
            make_df(spark, [], "page_id bigint, url string"), [], rules
        ).count()
        == 0
    )


def test_job_applies_list_rules(spark, data_dir, corpus_sql):
    result = to_pandas(url_verdicts(spark, data_dir))
    expected = corpus_sql(LISTED_URL_VERDICTS_SQL)
    unlisted = result[result.rule.isna()]
    assert ((unlisted.verdict == "block") == unlisted.mined_rule.notna()).all()
    result["verdict"] = result.verdict.where(result.rule.notna(), None)
    assert_frames_equal(result[expected.columns], expected, ["page_id"])
