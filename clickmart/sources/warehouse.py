"""Tables for external warehouses: Parquet files and a manifest that lists them.

Warehouses load a table from the files that its manifest names. Each task writes one file;
when all have succeeded, the new manifest takes the place of the old one in a single step.
A failed export therefore leaves the old table, and files of repeated or lost tasks are in
no manifest.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from clickmart.sources.stores import open_store

FORMAT = "warehouse_manifest"
MANIFEST = "manifest.json"


@dataclass
class WrittenFile(WriterCommitMessage):
    """A file that a task has completed; without rows it has none."""

    name: str
    rows: int


class ManifestWriter(DataSourceArrowWriter):
    """Writes the files of one export to the folder ``root`` and then its manifest."""

    def __init__(self, root: str):
        self.root, self.export = root.rstrip("/"), uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = open_store(self.root)
        name, rows, file = f"data/{self.export}-{uuid.uuid4().hex}.parquet", 0, None
        try:
            for batch in iterator:
                if file is None:
                    store.create_dir(f"{root}/data", recursive=True)
                    file = pq.ParquetWriter(f"{root}/{name}", batch.schema, filesystem=store)
                file.write_batch(batch)
                rows += len(batch)
        finally:
            if file is not None:
                file.close()
        return WrittenFile(name, rows)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, root = open_store(self.root)
        files = [m for m in messages if m is not None and m.rows]
        manifest = {"entries": [{"url": f"{self.root}/{m.name}", "rows": m.rows} for m in files]}
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{self.export}.json") as out:
            out.write(json.dumps(manifest).encode())
        store.move(f"{root}/{self.export}.json", f"{root}/{MANIFEST}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, root = open_store(self.root)
        for m in messages:
            if m is not None and m.rows:
                store.delete_file(f"{root}/{m.name}")


class ManifestSource(DataSource):
    """``df.write.format("warehouse_manifest").mode("overwrite").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: StructType, overwrite: bool) -> ManifestWriter:
        if not overwrite:
            raise ValueError("an export replaces its table: use mode 'overwrite'")
        return ManifestWriter(self.options["path"])


def read_manifest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table that a warehouse would load from ``root``."""
    text = spark.read.text(f"{root.rstrip('/')}/{MANIFEST}", wholetext=True).first()[0]
    files = [e["url"] for e in json.loads(text)["entries"]]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
