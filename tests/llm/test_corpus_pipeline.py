import pytest

import corpus_pipeline
from burnshed.llm.tables import SCHEMAS, read_table
from burnshed.workspace import write_and_reload
from tests.helpers import make_arrow_table, write_input_file
from tests.llm.samples import documents, prose, rows_of, unpack
from tests.llm.test_classifiers import junk, rude


def write_corpus(folder, rows, labels):
    docs = [
        (doc_id, text, None if doc_id % 9 == 0 else "en", None, None)
        for doc_id, text in rows
    ]
    write_input_file(folder, "documents", make_arrow_table(docs, SCHEMAS["documents"]))
    write_input_file(folder, "labels", make_arrow_table(labels, SCHEMAS["labels"]))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_triggers_full_gc_on_driver(spark, monkeypatch, name, stage):
    for step in (
        "drop_toxic",
        "drop_low_quality",
        "drop_near_duplicates",
        "read_labels",
    ):
        monkeypatch.setattr(corpus_pipeline, step, lambda *_: None)
    monkeypatch.setattr(
        corpus_pipeline, "pack_documents", lambda *_: spark.sql("SELECT X'00' AS ids")
    )
    gc_beans = getattr(
        spark._jvm, "java.lang.management.ManagementFactory"
    ).getGarbageCollectorMXBeans()
    full_gc_bean = next(
        bean
        for bean in gc_beans
        if "Old" in bean.getName() or "MarkSweep" in bean.getName()
    )
    count_before = full_gc_bean.getCollectionCount()
    stage(spark, None, "")
    assert full_gc_bean.getCollectionCount() > count_before, name


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path, plain_ids):
    clean = {n: prose(80 + n, n) for n in range(200)}
    dropped_by_stage = {
        "toxicity": {n: rude(80, n) for n in range(200, 280)},
        "quality": {**{n: junk(80, n) for n in range(300, 380)}, 381: None, 383: ""},
        "near_duplicates": {
            401: clean[1],
            403: clean[2] + " One more.",
            405: clean[3].replace("\n", " "),
        },
    }
    rows = [
        *clean.items(),
        (5, clean[5]),
        *(row for cases in dropped_by_stage.values() for row in cases.items()),
    ]
    labels = [
        (
            n,
            int(n not in dropped_by_stage["quality"]),
            int(n in dropped_by_stage["toxicity"]),
        )
        for n, _ in rows
        if n % 2 == 0
    ]
    write_corpus(tmp_path, rows, labels)

    docs, expected_ids = read_table(spark, str(tmp_path), "documents"), {
        doc_id for doc_id, _ in rows
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        expected_ids -= set(dropped_by_stage.get(name, ()))
        assert {row.doc_id for row in docs.collect()} == expected_ids and (
            name == "packing" or docs.dtypes == input_df.dtypes
        )
    chunks = sorted(rows_of(docs), key=lambda chunk: (chunk["doc_id"], chunk["start"]))
    packed_ids = [id_ for chunk in chunks for id_ in unpack(chunk["ids"])]
    assert packed_ids == [
        id_ for text in clean.values() for id_ in [*plain_ids(text), 1]
    ]


def test_handles_null_ids_long_text_and_column_name_collisions(
    spark, tmp_path, plain_ids
):
    clean = [*((n, prose(80 + n, n)) for n in range(100)), (None, prose(90, 1_001))]
    clean.append((500, prose(150_000, 1_002)))
    toxic = [(n, rude(80, n)) for n in range(200, 240)]
    low_quality = [(n, junk(80, n)) for n in range(300, 340)]
    labels = [
        (n, int(n < 300), int(200 <= n < 300))
        for n, _ in clean[:100] + toxic + low_quality
    ]
    write_corpus(tmp_path, [], labels)
    null_id_rows = [
        (None, text) for text in (None, rude(80, 0), junk(80, 0), clean[3][1])
    ]
    docs = documents(
        spark,
        clean + toxic + low_quality + null_id_rows,
        "score",
        "digest",
        "row_key",
        "kept",
        "ids",
        "start",
    )
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = write_and_reload(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        assert name == "packing" or docs.first()[2:] == tuple(input_df.columns[2:])
    token_counts = dict(docs.groupBy("doc_id").sum("length").collect())
    assert token_counts == {doc_id: len(plain_ids(text)) + 1 for doc_id, text in clean}


def test_training_sequences_contain_every_token_once_and_are_padded(
    spark, tmp_path, plain_ids, monkeypatch
):
    texts = [prose(300 + n, n) for n in range(12)]
    write_corpus(tmp_path, list(enumerate(texts)), [])
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    packed_ids = []
    for row in rows_of(
        corpus_pipeline.build_training_sequences(spark, str(tmp_path), pad_id=7)
    ):
        ids, length = unpack(row["ids"]), row["n_tokens"]
        assert ids[length:] == (
            [] if length.bit_count() == 1 else [7] * (2048 - length)
        )
        packed_ids += ids[:length]
    assert sorted(packed_ids) == sorted(
        id_ for text in texts for id_ in [*plain_ids(text), 1]
    )


def test_empty_tables(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
