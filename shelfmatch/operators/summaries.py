"""Small monthly summaries of a collection that later months can build on.

A month is summarised by its document count, a HyperLogLog sketch of its match keys, and a
sample of keys with their counts.  The sample holds the keys with the smallest
hashes.  A key among the smallest of several months together is also among the
smallest of each month that has it, so samples of months merge without loss:
add the counts up and keep the smallest hashes again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS

# Relative standard error of a distinct count: 1.04 / sqrt(2**14), about 0.8 %.
SKETCH_BITS = 14
# Keys in a sample; the rank of a median estimated from it has a standard error of 0.3 %.
SAMPLE_KEYS = 1 << 15


def month_of(instant: str):
    """The first day of the month of a timestamp column in UTC, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr(f"cast(floor(unix_micros({instant}) / 86400000000) as int)"))
    return F.trunc(day, "month")


def keys_by_month(docs: DataFrame) -> DataFrame:
    """Documents with ``modified`` as ``(month, key, n)``: how many of a month have each match key, as a hash."""
    # A hash skips nulls, so they are told apart from empty texts by their places.
    key = F.xxhash64(*MATCH_KEYS, *[F.col(k).isNull() for k in MATCH_KEYS]).alias("key")
    return docs.groupBy(month_of("modified").alias("month"), key).agg(F.count("*").alias("n"))


def counts(keyed: DataFrame) -> DataFrame:
    """One row for each month: ``month``, ``documents`` and the sketch ``keys``."""
    return keyed.groupBy("month").agg(F.sum("n").alias("documents"), F.hll_sketch_agg("key", SKETCH_BITS).alias("keys"))


def samples(keyed: DataFrame, sample_keys: int = SAMPLE_KEYS) -> DataFrame:
    """The ``sample_keys`` smallest keys of every month: ``(month, key, n)``."""
    place = F.row_number().over(Window.partitionBy("month").orderBy("key"))
    return keyed.withColumn("place", place).where(F.col("place") <= sample_keys).drop("place")


def growth(months: DataFrame) -> DataFrame:
    """For every month the documents up to its end, and an estimate of their different match keys.

    One row for each month is ordered in one task.
    """
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = months.select("month", F.sum("documents").over(so_far).alias("documents"), F.collect_list("keys").over(so_far).alias("all"))
    joined = F.aggregate("all", F.lit(None).cast("binary"), lambda a, b: F.coalesce(F.hll_union(a, b), b))
    return merged.select("month", "documents", F.hll_sketch_estimate(joined).cast("double").alias("estimate"))


def size_quantiles(sampled: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999), sample_keys: int = SAMPLE_KEYS) -> DataFrame:
    """Estimated quantiles ``(q, size)`` of the number of documents with the same match key, over all months given."""
    merged = sampled.groupBy("key").agg(F.sum("n").alias("n")).orderBy("key").limit(sample_keys)
    found = merged.agg(F.percentile_approx("n", list(quantiles), 100_000).alias("sizes")).where("sizes is not null")
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("sizes").alias("size"))
    return found.select(F.inline(pairs)).toDF("q", "size")
