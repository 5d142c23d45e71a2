"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie side by side,
with a hash of the id deciding inside a crowd of copies.  A size-weighted sample
of these keys gives the quantile boundaries of many ranges; ranges that turn
out overfull are sampled again and subdivided.  Every range is then ordered in
its own task, and a record's shard follows from the exact number of bytes before
it, so shard sizes differ by no more than one record.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmatch.session import checkpoint_dir

RECORD_BYTES = 16
RANGES_PER_SHARD = 8
# Most bytes of one range on average; a range is sorted by one task.
RANGE_BYTES = 512 << 20
# Sampled keys for each range; with 64, a range is rarely half as large again as planned.
SAMPLES_PER_RANGE = 64
OVERFULL = 2.0

_PLACE, _TIE, _RANGE, _BYTES, _ROW = "_shard_place", "_shard_tie", "_shard_range", "_shard_bytes_before", "_shard_row"


def _place(text: Column, tie: Column) -> Column:
    """A sortable key: 40 bits from the text, then 24 bits that spread its copies."""
    return F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24).bitwiseOR(tie.bitwiseAND(F.lit((1 << 24) - 1)))


def _range_of(boundaries: list[int]):
    edges = np.array(boundaries, np.int64)

    @F.pandas_udf("int")
    def find(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, place.to_numpy(), "right"))

    return find


def _sample_boundaries(keys: DataFrame, total: int, parts: int, seed: int) -> list[int]:
    """``parts - 1`` quantile boundaries from keys drawn with a chance in proportion to their size."""
    step = max(1, total // (parts * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64(_TIE, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    drawn = keys.where(chance * step < F.col("size")).select(_PLACE, F.greatest("size", F.lit(step)).alias("weight"))
    sample = drawn.toPandas().sort_values(_PLACE)
    reached = sample["weight"].cumsum().to_numpy()
    if not len(reached):
        return []
    at = np.searchsorted(reached, reached[-1] * np.arange(1, parts) / parts)
    return sorted({int(x) for x in sample[_PLACE].to_numpy()[at]})


def choose_boundaries(keys: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries of about ``ranges`` ranges of similar size, overfull ones subdivided."""
    boundaries = _sample_boundaries(keys, total, ranges, seed=1)
    sizes = keys.groupBy(_range_of(boundaries)(_PLACE).alias(_RANGE)).agg(F.sum("size").alias("size")).collect()
    edges = [-(1 << 63), *boundaries, (1 << 63) - 1]
    target = total / ranges
    for row in sizes:
        if row["size"] > OVERFULL * target:
            low, high = list(pairwise(edges))[row[_RANGE]]
            inside = keys.where(F.col(_PLACE).between(low, high))
            boundaries += _sample_boundaries(inside, row["size"], int(np.ceil(row["size"] / target)), seed=2)
    return sorted(set(boundaries))


def _row_numbers(rows: DataFrame, boundaries: list[int], rows_before: list[int]) -> DataFrame:
    """Rows with ``_shard_row``, their place in the order of the whole table; each range is ordered by itself."""
    order = Window.partitionBy(_RANGE).orderBy(_PLACE, _TIE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = rows.withColumn(_RANGE, _range_of(boundaries)(_PLACE))
    return ranged.withColumn(_ROW, F.count(F.lit(1)).over(order) - 1 + _listed(rows_before)(_RANGE))


def _listed(values: list[int]):
    table = np.array(values, np.int64)

    @F.pandas_udf("long")
    def find(at: pd.Series) -> pd.Series:
        return pd.Series(table[at.to_numpy()])

    return find


def _slots(first_rows: list[int]):
    """Shard and slot of a row number, given the row that each shard starts with."""
    starts = np.array(first_rows, np.int64)

    @F.pandas_udf("shard int, slot long")
    def find(row: pd.Series) -> pd.DataFrame:
        shard = np.searchsorted(starts, row.to_numpy(), "right") - 1
        return pd.DataFrame({"shard": shard, "slot": row.to_numpy() - starts[shard]})

    return find


def _shard_starts(keys: DataFrame, boundaries: list[int], shards: int, total: int) -> tuple[list[int], list[int]]:
    """Rows before each range, and the first row of each shard when bytes are divided evenly."""
    ranged = keys.withColumn(_RANGE, _range_of(boundaries)(_PLACE))
    rows_before, bytes_before = [0] * (len(boundaries) + 1), [0] * (len(boundaries) + 1)
    rows = size = 0
    counted = {r[0]: r for r in ranged.groupBy(_RANGE).agg(F.count(F.lit(1)), F.sum("size")).collect()}
    for i in range(len(boundaries) + 1):
        rows_before[i], bytes_before[i] = rows, size
        rows, size = rows + (counted[i][1] if i in counted else 0), size + (counted[i][2] if i in counted else 0)

    order = Window.partitionBy(_RANGE).orderBy(_PLACE, _TIE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ranged.select(
        "size",
        (F.sum("size").over(order) + _listed(bytes_before)(_RANGE)).alias(_BYTES),
        (F.count(F.lit(1)).over(order) - 1 + _listed(rows_before)(_RANGE)).alias(_ROW),
    )
    # The shard in which the middle of the record falls.
    shard = F.expr(f"cast((({_BYTES} * 2 - size) * {shards}) div {2 * total} as int)")
    first = {r[0]: r[1] for r in reached.groupBy(shard).agg(F.min(_ROW)).collect()}
    starts, following = [0] * shards, rows
    for i in reversed(range(shards)):
        starts[i] = following = first.get(i, following)
    return rows_before, starts


def shard_by_size(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (the record's place in its shard, from 0).

    A record's size is its UTF-8 bytes, none for a null text, plus 16.  Columns
    that already have one of the three names are replaced.  Repeated rows are
    records of their own.  The records come grouped by key range, and every
    range lies in one shard or in a few neighbouring ones.
    """
    checkpoint_dir(docs.sparkSession)
    tie = F.xxhash64(F.col(id_col))
    text = F.col(text_col).cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES
    rows = docs.withColumns({"size": size, _TIE: tie, _PLACE: _place(text, tie)})
    keys = rows.select(_PLACE, _TIE, "size").checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 1
    boundaries = choose_boundaries(keys, total, max(shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES)))
    rows_before, starts = _shard_starts(keys, boundaries, shards, total)
    placed = _row_numbers(rows, boundaries, rows_before).withColumn(_ROW, _slots(starts)(_ROW))
    return placed.withColumns({"shard": F.col(f"{_ROW}.shard"), "slot": F.col(f"{_ROW}.slot")}).drop(_PLACE, _TIE, _RANGE, _ROW)


def forty_even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` dealt to 40 shards of equal bytes, with a checksum of each text."""
    docs = shard_by_size(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), 40)
    return docs.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
