"""Which institution keeps its copy of each volume, with the burden spread evenly."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.session import saved

# Volumes with the same holders are dealt to at most this many lots; a lot moves as a whole.
LOTS = 1 << 20
# Running sums over lots are cut into this many parts, so that no task sums up all lots of two institutions.
_PARTS = 256


def retention_plan(docs: DataFrame, tolerance: float = 0.01, max_rounds: int = 100) -> DataFrame:
    """One keeper for each duplicate group, so that no institution keeps many more groups than it must.

    ``docs`` has ``path``, the match keys and ``sourceInstitution``.  The result
    has the match keys, ``held_by`` (all institutions with a copy, sorted),
    ``keeper`` and ``path``, the keeper's copy with the smallest path.  Documents
    without an institution are left out, and so are groups that have no others.

    Groups start with a holder picked by hash.  In each round every lot of
    groups is offered to another of its holders, and as many offers are taken
    as level the loads.  The rounds end when the largest load is within
    ``tolerance`` of the least that any plan can reach, or after ``max_rounds``.
    Only numbers for pairs of institutions reach Spark's driver.
    """
    copies = docs.where("sourceInstitution is not null").groupBy(*MATCH_KEYS, F.col("sourceInstitution").alias("by")).agg(F.min("path").alias("path"))
    groups = copies.groupBy(*MATCH_KEYS).agg(F.sort_array(F.collect_list(F.struct("by", "path"))).alias("copies"))
    lot = F.pmod(F.xxhash64(*MATCH_KEYS), F.lit(LOTS)).cast("int")
    groups = saved(groups.select(*MATCH_KEYS, "copies", F.col("copies.by").alias("held_by"), lot.alias("lot")), "held-groups")

    alone = groups.where(F.size("held_by") == 1)
    fixed = {r["by"]: r["n"] for r in alone.groupBy(F.col("held_by")[0].alias("by")).agg(F.count("*").alias("n")).collect()}
    lots = groups.where(F.size("held_by") > 1).groupBy("held_by", "lot").agg(F.count("*").alias("n"))
    keepers = _levelled(lots, fixed, tolerance, max_rounds)

    shared = groups.join(keepers.select("held_by", "lot", "keeper"), ["held_by", "lot"])
    kept = alone.withColumn("keeper", F.col("held_by")[0]).unionByName(shared)
    own = F.filter("copies", lambda c: c["by"] == F.col("keeper"))[0]["path"]
    return kept.select(*MATCH_KEYS, "held_by", "keeper", own.alias("path"))


def retention_loads(plan: DataFrame) -> DataFrame:
    """Per ``institution``: the groups that it ``held`` and those that it keeps (``kept``)."""
    each = plan.select("keeper", F.explode("held_by").alias("institution"))
    return each.groupBy("institution").agg(F.count("*").alias("held"), F.count_if(F.col("keeper") == F.col("institution")).alias("kept"))


def _levelled(lots: DataFrame, fixed: dict[str, int], tolerance: float, max_rounds: int) -> DataFrame:
    """``lots`` with a ``keeper`` each, moved between holders until the loads are level."""
    pick = lambda names, number: F.get(names, F.pmod(F.xxhash64("held_by", "lot", F.lit(number)), F.size(names)).cast("int"))
    lots = lots.withColumn("keeper", pick(F.col("held_by"), -1))
    for number in range(max_rounds):
        others = F.array_remove("held_by", F.col("keeper"))
        lots = saved(lots.select("held_by", "lot", "n", "keeper", pick(others, number).alias("to")), "retention-lots")
        pairs = lots.select("keeper", "to", "n", F.explode("held_by").alias("other")).groupBy("keeper", "other")
        offered, loads, reach = defaultdict(Counter), Counter(fixed), defaultdict(set)
        for r in pairs.agg(F.sum("n").alias("n"), F.sum(F.when(F.col("other") == F.col("to"), F.col("n"))).alias("offered")).collect():
            loads[r["other"]] += r["n"] if r["other"] == r["keeper"] else 0
            reach[r["keeper"]].add(r["other"])
            offered[r["keeper"]][r["other"]] += r["offered"] or 0
        if not reach or max(loads.values()) <= least_peak(loads, reach) * (1 + tolerance):
            break
        lots = _moved(lots, levelling_moves(loads, offered))
    return lots


def least_peak(loads: dict[str, int], reach: dict[str, set[str]]) -> int:
    """A largest load that no plan can go below.

    ``reach`` names the institutions that could take over something from each.
    Where a set of institutions can hand nothing to others, their mean load stays.
    """
    closed, least = set(), 0
    for top in sorted(loads, key=lambda i: (-loads[i], i)):
        new = [top] if top not in closed else []
        closed.update(new)
        for i in new:
            new.extend(reach.get(i, set()) - closed)
            closed.update(new)
        least = max(least, -(-sum(loads[i] for i in closed) // len(closed)))
    return least


def levelling_moves(loads: dict[str, int], offered: dict[str, dict[str, int]]) -> list[tuple[str, str, int]]:
    """How many groups go from one institution to another so that loads level out, within what is offered.

    Load is passed on from the fullest institution to the emptiest that a chain of offers leads to.
    """
    loads, moved, settled = dict(loads), Counter(), set()
    free = defaultdict(Counter, {i: Counter(to) for i, to in offered.items()})
    while rest := loads.keys() - settled:
        top = max(rest, key=lambda i: (loads[i], i))
        came_from, queue = {top: None}, [top]
        for i in queue:
            new = [j for j, n in free[i].items() if n > 0 and j not in came_from]
            came_from.update(dict.fromkeys(new, i))
            queue.extend(new)
        low = min(queue, key=lambda i: (loads[i], i))
        if loads[top] - loads[low] < 2:
            settled.add(top)
            continue
        chain, at = [], low
        while at != top:
            chain.append((came_from[at], at))
            at = came_from[at]
        n = min((loads[top] - loads[low]) // 2, *(free[a][b] for a, b in chain))
        for a, b in chain:
            free[a][b] -= n
            free[b][a] += n
            moved[a, b] += n
            moved[b, a] -= n
        loads[top] -= n
        loads[low] += n
    return [(a, b, n) for (a, b), n in sorted(moved.items()) if n > 0]


def _moved(lots: DataFrame, moves: list[tuple[str, str, int]]) -> DataFrame:
    """``lots`` after as many of those offered between two institutions changed hands as ``moves`` says."""
    columns = list(zip(*moves, strict=True)) or [[], [], []]
    table = pa.table({"keeper": pa.array(columns[0], pa.string()), "to": pa.array(columns[1], pa.string()), "wanted": pa.array(columns[2], pa.int64())})
    pair, part = ["keeper", "to"], F.pmod("lot", F.lit(_PARTS)).alias("part")
    offers = lots.select("*", part)
    earlier = Window.partitionBy(*pair).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = offers.groupBy(*pair, "part").agg(F.sum("n").alias("size")).select(*pair, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    wanted = parts.join(lots.sparkSession.createDataFrame(table), pair)
    within = Window.partitionBy(*pair, "part").orderBy("lot", "held_by").rowsBetween(Window.unboundedPreceding, 0)
    goes = F.coalesce(F.col("before") + F.sum("n").over(within) <= F.col("wanted"), F.lit(False))
    ranked = offers.join(wanted, [*pair, "part"], "left").withColumn("goes", goes)
    return ranked.select("held_by", "lot", "n", F.when(F.col("goes"), F.col("to")).otherwise(F.col("keeper")).alias("keeper"))
