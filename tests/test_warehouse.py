"""Exports for warehouses: whole tables, replaced at once or not at all."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmart.sources import sinks, warehouse
from clickmart.sources.stores import arrow_location


def test_stores_are_named_as_arrow_names_them():
    assert [arrow_location(u) for u in (
        "s3a://b/x.gz", "s3://b/x", "dbfs:/a/b", "file:///a/b", "file:/a/b", "/a/b", "hdfs://n:1/a",
        "abfss://c@a.dfs.core.windows.net/x")] == [
        "s3://b/x.gz", "s3://b/x", "/dbfs/a/b", "/a/b", "/a/b", "/a/b", "hdfs://n:1/a",
        "abfss://c@a.dfs.core.windows.net/x"]


def test_a_failed_export_leaves_the_old_table(spark, tmp_path):
    spark.dataSource.register(warehouse.ManifestSource)
    rows = [(i, Decimal(i) / 8, dt.datetime(2025, 1, 1, 0, 0, i), None if i % 2 else "é") for i in range(40)]
    table = spark.createDataFrame(rows, "id long, price decimal(18,3), at timestamp_ntz, name string")
    export = lambda df: sinks.export_to_warehouse({"sales": df}, warehouse.FORMAT,
                                                  {"path": f"{tmp_path}/{{table}}"})
    read = lambda: sorted(map(tuple, warehouse.read_manifest(
        spark, f"{tmp_path}/sales", table.schema).collect()))
    export(table.repartition(5))
    assert read() == sorted(rows)
    files = set((tmp_path / "sales" / "data").iterdir())
    broken = table.repartition(5).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("lost")))
                                             .otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        export(broken)
    assert read() == sorted(rows)
    assert files <= set((tmp_path / "sales" / "data").iterdir())
    export(table.filter("id < 3"))
    assert read() == rows[:3]
    export(table.limit(0))
    assert read() == []
    with pytest.raises(Exception, match="replaces its table"):
        table.write.format(warehouse.FORMAT).mode("append").save(f"{tmp_path}/sales")
