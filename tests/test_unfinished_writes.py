"""A stop while rows are copied into a stored table loses none of them."""

import pytest
from pyspark.sql import functions as F

from cabflow.operators.tables import ParquetTable

ROWS = "id int, month int, name string"


def _table(spark, path):
    return ParquetTable(spark, path, partition_col="part", partition_of=lambda df: F.col("month"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("following", ["exists", "upsert", "replace"])
def test_stop_between_two_partitions_is_made_good(spark, scratch, monkeypatch, following):
    table = _table(spark, f"{scratch}/t")
    assert not table.exists()
    table.upsert(spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")], ROWS), "id")
    copy = ParquetTable._copy

    def stopped(self, rows, mode):
        copy(self, rows.where("part = 1"), mode)  # the first partition is replaced
        copy(self, rows.where("part = 2").limit(1), mode)  # the second only in part
        raise KeyboardInterrupt

    monkeypatch.setattr(ParquetTable, "_copy", stopped)
    with pytest.raises(KeyboardInterrupt):
        table.upsert(spark.createDataFrame([(2, 1, "B"), (5, 2, "e")], ROWS), "id")
    monkeypatch.undo()
    expected = [(1, 1, "a"), (2, 1, "B"), (3, 2, "c"), (4, 3, "d"), (5, 2, "e")]
    assert _rows(table.read()) != expected
    again = _table(spark, table.path)
    if following == "exists":
        assert again.exists()
    elif following == "upsert":
        again.upsert(spark.createDataFrame([(2, 1, "B")], ROWS), "id")
    else:
        again.replace(spark.createDataFrame(expected, ROWS))
    assert _rows(again.read()) == expected


def test_stop_before_the_copy_leaves_the_table_alone(spark, scratch, monkeypatch):
    table = _table(spark, f"{scratch}/t")
    table.overwrite(spark.createDataFrame([(1, 1, "a")], ROWS))

    def failing(value):
        raise RuntimeError("an executor stops the job")

    broken = spark.createDataFrame([(2, 1, "b")], ROWS).withColumn("name", F.udf(failing, "string")("name"))
    with pytest.raises(Exception):
        table.upsert(broken, "id")
    assert table.exists() and _rows(table.read()) == [(1, 1, "a")]


def test_greater_version_stays_in_any_order(spark, scratch):
    rows = "id int, month int, shown int"
    for name, order in (("up", [1, 3, 2]), ("down", [3, 2, 1])):
        table = ParquetTable(spark, f"{scratch}/{name}", hidden=("rank",))
        for rank in order:
            table.upsert(spark.createDataFrame([(1, 1, rank * 10, rank)], rows + ", rank int"), "id", order=["rank"])
        assert table.read().columns == ["id", "month", "shown"] and table.read().first().shown == 30
