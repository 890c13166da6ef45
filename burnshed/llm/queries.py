"""Jobs that run each operator over a full table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnshed.llm.compression_bands import apply_quality_rules
from burnshed.llm.jaccard_join import find_jaccard_groups
from burnshed.llm.lexical_search import rank_documents
from burnshed.llm.licenses import scan_licenses
from burnshed.llm.near_duplicates import find_near_duplicate_groups
from burnshed.llm.packing import pack_documents
from burnshed.llm.part_enum import PartEnum
from burnshed.llm.periodic_runs import find_periodic_runs
from burnshed.llm.piece_model import PieceModel
from burnshed.llm.piece_transducer import decode_pieces, encode_pieces
from burnshed.llm.quality import fit_quality_model
from burnshed.llm.sketches import SimilaritySettings
from burnshed.llm.tables import read_labels, read_table
from burnshed.llm.token_store import write_token_store
from burnshed.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from burnshed.llm.toxicity import screen_toxicity
from burnshed.llm.url_rules import (
    UrlListRule,
    filter_urls,
    mine_block_rules,
    apply_url_list_rules,
)
from burnshed.operators.partitioning import ensure_scan_parallelism
from burnshed.workspace import make_unique_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

URL_LIST_RULES = (
    UrlListRule("allow", "org", "/"),
    UrlListRule("block", "example.org", "/es/"),
    UrlListRule("block", "example.org", "/en/1"),
    UrlListRule("allow", "com", "/fr/"),
    UrlListRule("block", "com", "/de/"),
)

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by the allow/block list, falling back to rules mined from the URLs that it labels."""
    pages = read_table(spark, data_dir, "pages")
    labelled = apply_url_list_rules(pages, URL_LIST_RULES).withColumn(
        "blocked", F.col("verdict") == "block"
    )
    return filter_urls(pages, URL_LIST_RULES, mine_block_rules(labelled))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(threshold=0.85)
    ).drop("row_key")


def stored_token_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids (with EOS id 0) to a token store, then read them back and checksum them."""
    encoder = DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=0)
    store = write_token_store(
        _read_documents(spark, data_dir),
        encoder,
        output_dir or make_unique_path(spark, "tokens"),
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "byte_length"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    model = PieceModel(get_tokenizer_path(SENTENCEPIECE_FILE))
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, data_dir), model), model
    )
    is_restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_pieces"),
        "decoded",
        is_restored.alias("restored"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression metrics and quality-rule verdict."""
    verdicts = apply_quality_rules(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts.select(*leading_cols, *verdicts.drop(*leading_cols).columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the ``held_out`` third from training."""
    held_out = _fold_id(3) == 1
    labels = read_labels(spark, data_dir, "toxic").where(~held_out)
    screened = screen_toxicity(
        _read_documents(spark, data_dir), labels, default_threshold=TOXICITY_THRESHOLD
    )
    return screened.select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), "threshold", "rejected"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their locations."""
    return scan_licenses(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents (with EOS id 1) into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=1),
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the labels of the ``held_out`` fifth from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return model.score(docs).select(*_prediction_columns(held_out, QUALITY_THRESHOLD))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by an exact similarity join, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_jaccard_groups(
        _read_documents(spark, data_dir), PartEnum(threshold=0.9), shingle_words=3
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (earliest on ties), and checksums of its runs and collapsed text."""
    longest_sql = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run.length)))"
    runs_csv_sql = "array_join(transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\\n')), '')"
    return (
        find_periodic_runs(docs.select("doc_id", "text"))
        .withColumn("longest", F.expr(longest_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.start",
            "longest.length",
            "longest.period",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2({runs_csv_sql}, 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return rank_documents(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        top_k=50,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_scan_parallelism(read_table(spark, data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]
