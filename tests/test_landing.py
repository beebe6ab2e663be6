"""Landing delivered files byte for byte, and reading them although columns drift."""

from __future__ import annotations

import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from cabflow.sources import drift
from cabflow.sources.inputs import Inputs
from cabflow.sources.objects import Store, listing


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _contents(spark, folder) -> dict[str, bytes]:
    return {r.source_uri: bytes(r.content) for r in Inputs(spark, folder).origin_bodies().collect()}


def _file(**columns) -> bytes:
    out = io.BytesIO()
    pd.DataFrame(columns).to_parquet(out, coerce_timestamps="us")
    return out.getvalue()


EXPECTED = StructType([StructField("id", LongType()), StructField("at", TimestampNTZType()), StructField("fare", DoubleType()), StructField("flag", StringType())])


def test_files_with_other_columns_read_as_one_table(spark, scratch):
    when = pd.Timestamp("2024-01-02 03:04:05")
    store = Store(scratch)
    files = {
        "a.parquet": _file(ID=[1.0, None], At=["2024-01-02 03:04:05", None], extra=[1, 2]),
        "b.parquet": _file(fare=[2.5], id=pd.array([2], "int32"), at=[when]),
        "c.parquet": b"<html>notice</html>",
        "d.parquet": b"",
    }
    for name, content in files.items():
        store.put(name, [content])
    described = drift.schemas_of_objects(listing(spark, scratch), scratch)
    rows = drift.read_by_name(spark, described, scratch, EXPECTED).collect()
    assert {tuple(r) for r in rows} == {(1, when.to_pydatetime(), None, None), (None, None, None, None), (2, when.to_pydatetime(), 2.5, None)}
    assert {r.object_key for r in described.where("NOT readable").collect()} == {"c.parquet", "d.parquet"}
    store.put("a.parquet", [_file(id=[1.5])])
    with pytest.raises(Exception, match="can't be read as bigint"):
        drift.read_by_name(spark, described.where("object_key = 'a.parquet'"), scratch, EXPECTED).collect()


def test_drift_lists_each_differing_column(spark):
    bodies = [("old", _file(ID=[1], At=["x"], toll=[1.0])), ("same", _file(flag=["a"], fare=[1.0], at=[pd.Timestamp(0)], id=[1])), ("page", b"oops")]
    files = drift.schemas_of_contents(spark.createDataFrame(bodies, "source_uri string, content binary"))
    assert {tuple(r) for r in drift.schema_drift(files, EXPECTED).collect()} == {
        ("old", "at", "retyped", "timestamp_ntz", "string"),
        ("old", "toll", "added", None, "double"),
        ("old", "fare", "removed", "double", None),
        ("old", "flag", "removed", "string", None),
        ("page", None, "unreadable", None, None),
    }


def test_archive_gives_the_mart_of_its_readable_files(spark, sf001, scratch):
    from cabflow.plans import archive
    from cabflow.plans.build import Build
    from cabflow.plans.layers import Layers

    i = Inputs(spark, sf001)
    build = Build(Layers(spark, scratch, env="prod", prefix="ta_"))
    root = f"{scratch}/files"
    for run in range(2):
        status = archive.land_archive(2020, 2021, i.origin_files(), i.origin_bodies(), root)
        assert (status.where("status = 'SUCCESS'").count() == 0) == (run == 1)
        mart = archive.archive_performance(build, i.zone_revisions(), root)
        trips = []
        for uri, content in _contents(spark, sf001).items():
            if "yellow_tripdata_2020" in uri or "yellow_tripdata_2021" in uri:
                if content.startswith(b"PAR1"):
                    trips.append(pd.read_parquet(io.BytesIO(content)).rename(columns=str.lower)[["vendorid", "tpep_pickup_datetime"]])
        assert mart.agg(F.sum("total_trips")).first()[0] == len(pd.concat(trips).drop_duplicates())
        assert build.layers.read("silver", "unreadable_files").count() == 3
