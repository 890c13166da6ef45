"""Verify that tasks retried after a partial failure produce the same results as tasks that succeed on the first attempt."""

from collections import Counter
from dataclasses import replace

from pyspark import TaskContext

from burnshed.llm.jaccard_join import find_jaccard_groups
from burnshed.llm.lexical_search import TermIndex
from burnshed.llm.packing import pack_documents
from burnshed.llm.queries import BYTE_BPE_FILE, periodic_run_digests
from burnshed.llm.token_store import write_token_store
from burnshed.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from burnshed.workspace import write_and_reload
from tests.llm.repeats import make_digest_row, split
from tests.llm.samples import documents, make_near_duplicates, prose, rows_of
from tests.llm.similar import find_similar_pairs_brute_force, find_connected_components
from tests.llm.test_lexical_search import collect_hits, search_brute_force, queries
from tests.llm.test_periodic_runs import looping_text


def make_encoder():
    return DocumentEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=1)


def make_failing_encoder(marker_dir):
    """Return an encoder that fails each task's first attempt on its second batch and writes a marker file to ``marker_dir``."""

    class FailingEncoder(DocumentEncoder):
        batches = 0

        def encode(self, texts):
            if task_context := TaskContext.get():
                self.batches += 1
                if self.batches > 1 and task_context.attemptNumber() == 0:
                    (marker_dir / f"failed-{task_context.taskAttemptId()}").touch()
                    raise OSError("A failure made up for the test.")
            return super().encode(texts)

    return FailingEncoder(get_tokenizer_path(BYTE_BPE_FILE), end_id=1)


def inject_failure_after_output(df, marker_dir):
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if (task_context := TaskContext.get()).attemptNumber() == 0:
            (marker_dir / f"failed-{task_context.taskAttemptId()}").touch()
            raise OSError("A failure made up for the test.")

    return df.mapInArrow(yield_then_fail, df.schema)


def make_multi_batch_documents(spark, folder):
    rows = [(doc_id, prose(100 + doc_id * 37 % 4_000, doc_id)) for doc_id in range(400)]
    return write_and_reload(documents(spark, rows), str(folder / "documents")).coalesce(
        2
    )


def collect_sorted(df):
    return rows_of(df.orderBy("doc_id", "start"))


def test_packing_recovers_from_task_failure(spark, tmp_path):
    docs = make_multi_batch_documents(spark, tmp_path)
    retried_df = pack_documents(docs, make_failing_encoder(tmp_path))
    assert list(tmp_path.glob("failed-*"))
    assert collect_sorted(retried_df) == collect_sorted(
        pack_documents(docs, make_encoder())
    )


def test_token_store_recovers_from_task_failure(spark, tmp_path):
    docs = make_multi_batch_documents(spark, tmp_path)
    retried_store = write_token_store(
        docs, make_failing_encoder(tmp_path), str(tmp_path / "retried")
    )
    baseline_store = write_token_store(docs, make_encoder(), str(tmp_path / "steady"))
    assert list(tmp_path.glob("failed-*"))
    assert collect_sorted(retried_store.read()) == collect_sorted(baseline_store.read())


def test_jaccard_join_recovers_from_task_failure(spark, tmp_path):
    texts = [
        text for seed in range(4) for text in make_near_duplicates(120, 6, 4, seed)
    ]
    groups = rows_of(
        find_jaccard_groups(
            inject_failure_after_output(documents(spark, enumerate(texts)), tmp_path)
        )
    )
    expected = find_connected_components(
        range(len(texts)), find_similar_pairs_brute_force(texts, 90, 3)
    )
    assert list(tmp_path.glob("failed-*")) and len(groups) == len(texts)
    assert {row["doc_id"]: row["component_id"] for row in groups} == expected


def test_periodic_runs_recover_from_task_failure(spark, tmp_path):
    rows = [(doc_id, looping_text(doc_id)) for doc_id in range(30)]
    digests = collect_hits(
        periodic_run_digests(
            inject_failure_after_output(documents(spark, rows), tmp_path)
        )
    )
    assert list(tmp_path.glob("failed-*"))
    assert digests == Counter(
        make_digest_row(doc_id, split(text)) for doc_id, text in rows
    )


def test_ranked_search_recovers_from_task_failure(spark, tmp_path):
    doc_rows = [(doc_id, prose(5 + doc_id, doc_id)) for doc_id in range(90)]
    query_rows = [(1, prose(12, 500))]
    index = TermIndex.of(documents(spark, doc_rows))
    hits = collect_hits(
        replace(
            index, counts=inject_failure_after_output(index.counts, tmp_path)
        ).search(queries(spark, query_rows))
    )
    assert list(tmp_path.glob("failed-*")) and hits == search_brute_force(
        doc_rows, query_rows
    )
