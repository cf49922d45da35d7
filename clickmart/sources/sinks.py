"""Writers: Parquet tables, CSV and JSON exports, generic connector sinks.

Every writer replaces its target (mode ``overwrite``). Timestamps are
written with microseconds so exports read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` in ``fmt`` (parquet, csv, json, or a connector)."""
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    if fmt in ("csv", "json"):
        opts.setdefault("timestampNTZFormat", _TS_FORMAT)
        opts.setdefault("timestampFormat", _TS_FORMAT)
    df.write.format(fmt).options(**opts).mode("overwrite").save(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """CSV files with a header line in every file; fields with commas, quotes
    or line breaks are quoted."""
    return write_table(df, path, "csv", {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                                         "ignoreTrailingWhiteSpace": "false"})


def export_json(df: DataFrame, path: str) -> str:
    """JSON lines, one object per row, UTF-8 text unchanged."""
    return write_table(df, path, "json")


def read_export(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read an export back with the mart's schema."""
    reader = spark.read.schema(schema).option("timestampNTZFormat", _TS_FORMAT) \
        .option("timestampFormat", _TS_FORMAT)
    if fmt == "csv":
        return (reader.option("header", "true").option("escape", '"')
                .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
                .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return reader.json(path)


def export_to_warehouse(tables: dict[str, DataFrame], fmt: str,
                        options: dict[str, str] | None = None) -> list[str]:
    """Write each named table through a warehouse connector, replacing it.

    ``fmt`` is the connector's format name and ``options`` its settings
    (project, dataset, staging bucket ...). ``{table}`` in an option value is
    replaced by each table's name; without any, the ``table`` option is set
    to it. The connector's jar must be on the cluster's classpath.
    """
    written = []
    for name, df in tables.items():
        opts = {k: v.replace("{table}", name) for k, v in (options or {}).items()}
        if not any("{table}" in v for v in (options or {}).values()):
            opts.setdefault("table", name)
        df.write.format(fmt).options(**opts).mode("overwrite").save()
        written.append(name)
    return written
