"""The ID manifest: reading it, validating IDs and resolving their file paths.

A manifest is a DataFrame ``(line_no BIGINT, value STRING)``, one row per
line of an ID list, kept exactly as written: no trimming, filtering or
removal of repeats.  ``read_manifest_text`` builds one from a text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.identifiers import id_local, id_namespace, id_path, is_valid_id


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """A manifest from a text file (or folder of them), one ID per line.

    ``line_no`` comes from ``monotonically_increasing_id``: unique and
    increasing in file order, but not dense, and computed without a shuffle
    or a pass over the data.  A trailing carriage return stays in the value.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_no"), F.col("value"))


def manifest_scan(spark: SparkSession, lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Manifest rows ``(line_no, id)`` spread over ``num_partitions`` (or the default parallelism).

    The values are copied unchanged; round-robin repartitioning spreads a
    manifest that arrives as one file over every executor before the
    per-row work (validation, lookup, file reads) starts.
    """
    if num_partitions is not None and num_partitions <= 0:
        raise ValueError("num_partitions must be positive")
    n = num_partitions or spark.sparkContext.defaultParallelism
    return lines.select(F.col("line_no"), F.col("value").alias("id")).repartition(n)


def id_validate(manifest: DataFrame) -> DataFrame:
    """Every manifest line with its validity, namespace and local ID.

    ``valid`` is never null; ``namespace`` and ``local_id`` are null for
    invalid lines.  Case is kept.
    """
    value = F.col("value")
    return manifest.select(
        "line_no",
        value.alias("id"),
        is_valid_id(value).alias("valid"),
        id_namespace(value).alias("namespace"),
        id_local(value).alias("local_id"),
    )


def path_resolve(manifest: DataFrame) -> DataFrame:
    """Valid manifest lines with the relative pairtree path of their metadata file."""
    value = F.col("value")
    return manifest.where(is_valid_id(value)).select("line_no", value.alias("id"), id_path(value).alias("path"))
