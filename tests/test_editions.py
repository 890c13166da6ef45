import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burnshed.sinks.editions import VersionedFireTable
from tests.helpers import make_df

BASINS_SCHEMA = "fire_id bigint, huc_id string, score int"
INITIAL_ROWS = [
    (fire_id, f"{fire_id:02d}{basin:03d}", 0)
    for fire_id in range(20)
    for basin in range(200 if fire_id == 1 else 3)
]


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedFireTable(spark, str(tmp_path))
    versioned_table.replace_all(make_df(spark, INITIAL_ROWS, BASINS_SCHEMA))
    return versioned_table


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_replacing_small_fire_writes_only_its_rows(spark, table, tmp_path):
    rescored = [(7, "07000", 5), (7, "07001", 6)]
    for rows in ([(7, "07000", 1)], rescored):
        table.replace_fires(make_df(spark, rows, BASINS_SCHEMA))
    assert len(pq.read_table(max(tmp_path.iterdir()))) == 2
    expected = sorted([row for row in INITIAL_ROWS if row[0] != 7] + rescored)
    assert collect_sorted(table.read()) == expected
    fire_ids = make_df(spark, [(3,), (7,)], "fire_id bigint")
    assert collect_sorted(table.read(fire_ids)) == [
        row for row in expected if row[0] in (3, 7)
    ]

    table.compact()
    assert collect_sorted(table.read()) == expected
    assert all(
        max(tmp_path.iterdir()).name in file for file in table.read().inputFiles()
    )


def test_interrupted_write_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("burnshed.sinks.versions.write_text", raise_interrupted)
        table.replace_fires(make_df(spark, [(7, "07000", 1)], BASINS_SCHEMA))
    table.replace_fires(make_df(spark, [(20, "20000", 1)], BASINS_SCHEMA))
    assert collect_sorted(table.read()) == [*INITIAL_ROWS, (20, "20000", 1)]


def test_large_fire_is_split_across_files(cluster_sized, table):
    files = (
        table.spark.read.parquet(table.path)
        .where("fire_id = 1")
        .select(F.input_file_name())
        .distinct()
    )
    assert files.count() > 3
