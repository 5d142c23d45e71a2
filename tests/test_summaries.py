"""Monthly summaries against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators import summaries
from shelfmatch.plans import monthly
from tests import brute_force
from tests.conftest import arrow_rows

KEYS = ("title", "pubDate", "enumerationChronology")


@pytest.fixture(scope="module")
def exact(data_dir):
    """Every usable document's month and match key."""
    rows = []
    for modified, content in arrow_rows(f"{data_dir}/sf0.1", "volume_docs", ["modified", "content"]):
        doc = brute_force.document(content)
        if doc:
            rows.append((modified.date().replace(day=1), tuple(doc[k] for k in KEYS)))
    return sorted(rows, key=lambda r: r[0])


def test_growth_over_two_runs(spark, data_dir, scratch, exact):
    store = spark.read.parquet(f"{data_dir}/sf0.1/volume_docs.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        cut = F.lit("2019-01-01 00:00:00+00:00").cast("timestamp")
        monthly.add_months(spark, store.where(F.col("modified") < cut), scratch)
        # Whoever reads the content of a summarised month fails.
        unread = F.when(F.col("modified") < cut, F.expr("cast(raise_error('read again') as binary)")).otherwise(F.col("content"))
        monthly.add_months(spark, store.withColumn("content", unread), scratch)
        got = {r["month"]: r for r in summaries.growth(monthly.month_counts(spark, scratch)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    seen, documents, want = set(), 0, {}
    for month, key in exact:
        seen.add(key)
        documents += 1
        want[month] = (documents, len(seen))
    assert {m: r["documents"] for m, r in got.items()} == {m: n for m, (n, _) in want.items()}
    assert all(abs(got[m]["estimate"] - distinct) <= 0.05 * distinct for m, (_, distinct) in want.items())

    sizes = sorted(Counter(k for _, k in exact).values())
    for r in summaries.size_quantiles(monthly.month_samples(spark, scratch)).collect():
        low, high = sum(s < r["size"] for s in sizes), sum(s <= r["size"] for s in sizes)
        assert low - 0.01 * len(sizes) <= r["q"] * len(sizes) <= high + 0.01 * len(sizes)


def test_samples_of_months_merge_without_loss(spark):
    docs = spark.range(4000).select(
        F.concat(F.lit("t"), F.col("id") % 700).alias("title"), F.lit(None).cast("string").alias("pubDate"), F.lit("").alias("enumerationChronology"),
        F.timestamp_seconds(F.col("id") * 10_000).alias("modified"),
    )
    keyed = summaries.keys_by_month(docs)
    whole = keyed.groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").limit(50).collect()
    merged = summaries.samples(keyed, 50).groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").limit(50).collect()
    assert merged == whole


def test_no_documents(spark, scratch):
    schema = "path string, modified timestamp, content binary"
    monthly.add_months(spark, spark.createDataFrame([], schema), scratch)
    monthly.add_months(spark, spark.createDataFrame([("p", dt.datetime(2020, 5, 3), bytearray(b"{}"))], schema), scratch)
    assert summaries.growth(monthly.month_counts(spark, scratch)).isEmpty()
    assert summaries.size_quantiles(monthly.month_samples(spark, scratch)).isEmpty()
