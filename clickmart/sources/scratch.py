"""Intermediate tables in the shared scratch folder.

A long job cuts its lineage by writing an intermediate result once and
reading it back, so the loss of an executor repeats one step instead of the
whole job. Tables go to the folder that ``spark.checkpoint.dir`` names, which
every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import checkpoint_dir


class Scratch:
    """Writes intermediate tables, and removes those it wrote itself."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.count = 0

    def new_path(self) -> str:
        """A folder of its own for the next table."""
        self.count += 1
        return f"{self.root}/{self.count:04d}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, number: int) -> None:
        """Remove table ``number``, written by this object, once nothing reads it."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{number:04d}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(path, True)
