"""Joins in which a few keys may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one in this many rows, so there are always fewer hot keys than this.
MOST_HOT_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, keys: Sequence[str], weight: str, most_hot: int = MOST_HOT_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each value of ``keys``.

    ``weight`` names the column of ``facts`` that counts the rows of its key.
    Facts of hot keys are sent to the rows; only the other rows move.  Both
    sides are read twice, so give stored tables.
    """
    keys = list(keys)
    total = facts.agg(F.sum(weight)).first()[0] or 0
    is_hot = F.col(weight) * most_hot > F.lit(total)
    hot, cold = facts.where(is_hot), facts.where(~is_hot)
    spread = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold, keys)
    return rows.join(F.broadcast(hot), keys).unionByName(spread)
