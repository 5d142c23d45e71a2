"""Saving monthly summaries of the collection, and adding further months to them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.operators import summaries
from shelfmatch.operators.parsing import usable_documents
from shelfmatch.plans import sinks
from shelfmatch.session import saved

COUNTS = "counts"
SAMPLES = "samples"


def _folders(spark: SparkSession, folder: str, table: str) -> list[str]:
    folder = folder.rstrip("/")
    return [f"{folder}/{name}/{table}" for name in sinks.child_folders(spark, folder)]


def month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The saved ``(month, documents, keys)`` of all months."""
    return spark.read.parquet(*_folders(spark, folder, COUNTS))


def month_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The saved ``(month, key, n)`` samples of all months."""
    return spark.read.parquet(*_folders(spark, folder, SAMPLES))


def add_months(spark: SparkSession, store: DataFrame, folder: str) -> None:
    """Summarise the months of ``store`` that come after those already in ``folder``.

    Documents of summarised months are not read again, so add a month when it
    is over.  Each call adds a folder of its own, all or nothing.
    """
    output = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    if sinks.child_folders(spark, folder):
        last = month_counts(spark, folder).agg(F.max("month")).first()[0]
        if last is not None:
            # A bound on the plain column reaches the scan.
            next_month = F.add_months(F.lit(last), 1)
            days = spark.range(1).select(F.datediff(next_month, F.lit("1970-01-01").cast("date"))).first()[0]
            store = store.where(F.col("modified") >= F.timestamp_seconds(F.lit(days * 86400)))
    docs = usable_documents(store, ("volumeIdentifier", *MATCH_KEYS), keep=("modified",))
    keyed = saved(summaries.keys_by_month(docs), "month-keys")
    staging = sinks.staging_folder(output)
    summaries.counts(keyed).write.parquet(f"{staging}/{COUNTS}")
    summaries.samples(keyed).write.parquet(f"{staging}/{SAMPLES}")
    sinks.publish(spark, staging, output)
