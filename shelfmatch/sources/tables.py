"""Reading the catalogue tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library works on, each stored as ``<folder>/<name>.parquet``.
VOLUME_DOCS = "volume_docs"
MANIFEST_LINES = "manifest_lines"
DOC_UPDATES = "doc_updates"
CATALOG_RECORDS = "catalog_records"

# Bytes of files that one streaming batch takes by default (64 GiB).
BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``.

    Nothing is selected here: each query selects its own columns, so
    Catalyst prunes the scan to them (the ``content`` bytes of the document
    store are only read by queries that parse documents).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` as a stream of its files.

    The path is given as a one-match glob (``<name>.parque[t]``): Spark's file
    stream source accepts a glob whether the table is one file or a folder
    of part files, where a plain file path would be rejected.  A batch takes
    files up to ``bytes_per_batch``, so that it has work for the whole cluster
    however the table is cut into files.
    """
    schema = read_table(spark, folder, name).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
    )
