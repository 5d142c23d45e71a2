"""The trie of all conversation prefixes, with counts for every node.

Conversations that start with the same turns share the nodes of these turns.
The trie tells how often each beginning occurs and how much text is stored or
computed again for every conversation that repeats it.

How the work is spread:

* Turns are sorted by conversation and turn over all partitions.  Every row gets
  a rolling digest of its conversation up to that turn.  A conversation cut by a
  partition's end goes on from the state its predecessor ended with, so no
  conversation needs to fit in a task.
* Equal digests are one node.  A node belongs to its smallest conversation, which
  alone brings the node's own values to the sums.
* Sums over subtrees are made in shards of whole conversation segments.  A shard
  numbers its distinct digests by a minimal perfect hash, scatters the values
  into flat arrays, and adds every slot to its parent's, deepest turns first.
  Partial sums of a node from several shards are added up by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.llm.hot_keys import join_facts
from shelfmatch.llm.words import mix
from shelfmatch.session import checkpoint_dir

SHARD_ROWS = 1 << 18
SEGMENT_TURNS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1
_DIGEST = ["one", "two"]
_PARENT = ["parent_one", "parent_two"]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions and digests within one partition; a conversation may span batches."""
    part, last, count, digest = TaskContext.get().partitionId(), None, 0, [0, 0]
    for batch in batches:
        n = len(batch)
        if n == 0:
            continue
        ids = batch.column(0).to_numpy()
        row = np.arange(n)
        starts = np.ones(n, bool)
        starts[1:] = ids[1:] != ids[:-1]
        starts[0] = last is None or ids[0] != last
        first = np.maximum.accumulate(np.where(starts, row, -1))
        carried = first < 0
        positions = row - first + np.where(carried, count, 1)
        up, down = _powers(_BASE, n), _powers(_INVERSE, n)
        found = []
        for lane in (0, 1):
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(batch.column(1 + lane).to_numpy().view(np.uint64) * down[:-1], out=total[1:])
            rolled = up[:-1] * (total[1:] - total[np.maximum(first, 0)])
            rolled[carried] += up[1:][carried] * np.uint64(digest[lane])
            found.append(rolled)
        last, count, digest = ids[-1], int(positions[-1]), [int(f[-1]) for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.full(n, part)), pa.array(positions), *(pa.array(f.view(np.int64)) for f in found),
             batch.column(1), batch.column(2), batch.column(3)],
            ["conv_id", "part", "depth", *_DIGEST, "turn_one", "turn_two", "chars"],
        )


def _carried_states(rolled: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """For each partition that goes on with the conversation before it: the conversation, its turns so far and its digest.

    One row for each partition reaches the driver.
    """
    state = F.struct("conv_id", "depth", *_DIGEST)
    ends = rolled.groupBy("part").agg(F.min("conv_id").alias("first"), F.max_by(state, F.struct("conv_id", "depth")).alias("last"))
    carried, before = {}, None
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        conv, turns, one, two = row["last"]
        if before and before[0] == row["first"]:
            carried[row["part"]] = before
            if conv == before[0]:
                lift = pow(_BASE, turns, 1 << 64)
                one, two, turns = (one + lift * before[2]) & _MASK, (two + lift * before[3]) & _MASK, turns + before[1]
        before = (conv, turns, one & _MASK, two & _MASK)
    return carried


def _continued(carried: dict[int, tuple[int, int, int, int]]):
    """Whole positions and digests, and the digest of the prefix one turn shorter."""

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, depths = (batch.column(i).to_numpy() for i in range(3))
            digests = [batch.column(3 + lane).to_numpy().view(np.uint64).copy() for lane in (0, 1)]
            depths = depths.copy()
            for part in np.unique(parts).tolist():
                if part not in carried:
                    continue
                conv, turns, *state = carried[part]
                rows = np.flatnonzero((parts == part) & (ids == conv))
                lifts = np.fromiter((pow(_BASE, int(d), 1 << 64) for d in depths[rows]), np.uint64, len(rows))
                for lane in (0, 1):
                    digests[lane][rows] += lifts * np.uint64(state[lane])
                depths[rows] += turns
            parents = [(digests[lane] - batch.column(5 + lane).to_numpy().view(np.uint64)) * np.uint64(_INVERSE) for lane in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(depths), *(pa.array(x.view(np.int64)) for x in (*digests, *parents)),
                 batch.column(5), batch.column(6), batch.column(7)],
                ["conv_id", "depth", *_DIGEST, *_PARENT, "turn_one", "turn_two", "chars"],
            )

    return go_on


def _in_sequence(turns: DataFrame, order: list[str]) -> DataFrame:
    """Turns with their position and the digests of the prefixes that end with and before them."""
    checkpoint_dir(turns.sparkSession)
    turns = turns.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
    rolled = turns.select("conv_id", "turn_one", "turn_two", "chars").mapInArrow(
        _rolling, "conv_id long, part long, depth long, one long, two long, turn_one long, turn_two long, chars long"
    ).checkpoint()
    return rolled.mapInArrow(
        _continued(_carried_states(rolled)),
        "conv_id long, depth long, one long, two long, parent_one long, parent_two long, turn_one long, turn_two long, chars long",
    )


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns of ``(conv_id, turn, role, text)`` as ``(conv_id, position, turn_one, turn_two, chars)``.

    Positions count from 1 in the order of ``turn``, null first; turns at one
    place stand in the order of role and text.  A null role or text is empty.
    Two hashes and a length stand for the content.  Rows without a conversation
    are left out.
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    )
    content = filled.select(
        "*",
        F.xxhash64("role", "text").alias("turn_one"),
        F.xxhash64("text", "role", F.lit(1)).alias("turn_two"),
        F.length("text").cast("long").alias("chars"),
    )
    return _in_sequence(content, ["turn", "role", "text"]).select("conv_id", F.col("depth").alias("position"), "turn_one", "turn_two", "chars")


class SlotTable:
    """A minimal perfect hash: each of ``n`` distinct 64-bit keys has a slot of its own from 0 to ``n - 1``.

    A key that meets no other at its place in a level's bit array is settled
    there; the others go on to the next, smaller level.  A key outside the set
    gets any slot, so callers compare what the slot holds.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            at = self._places(keys, len(self._levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self._levels.append((alone, settled - 1 + np.cumsum(alone)))
            settled += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x5851F42D4C957F2D & _MASK)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self._levels):
            at = self._places(keys[left], level, len(alone))
            hit = alone[at]
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found


def _key(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return mix(one) ^ mix(two + np.uint64(_BASE))


def _numbered(one: np.ndarray, two: np.ndarray) -> tuple[SlotTable, np.ndarray, np.ndarray]:
    """A slot table of the distinct digests, the slot of every row, and for every slot a row that holds its digest."""
    keys, first = np.unique(_key(one, two), return_index=True)
    table = SlotTable(keys)
    held = np.empty(len(keys), np.int64)
    held[table.slots(keys)] = first
    slots = table.slots(_key(one, two))
    if (one[held[slots]] != one).any() or (two[held[slots]] != two).any():
        raise ValueError("two different digests of one shard share a key")
    return table, slots, held


def _subtree_sums(segment_turns: int):
    """Sums of ``leaves`` and ``saved`` over what a shard holds of every node's subtree, up to the end of the node's segment."""

    def add_up(shard: pa.Table) -> pa.Table:
        column = lambda name: shard.column(name).to_numpy()
        one, two, above_one, above_two = (column(c).view(np.uint64) for c in (*_DIGEST, *_PARENT))
        table, slots, held = _numbered(one, two)
        above = table.slots(_key(above_one[held], above_two[held]))
        depths = column("depth")[held]
        inside = (one[held[above]] == above_one[held]) & (two[held[above]] == above_two[held]) & ((depths - 1) % segment_turns != 0)
        sums = []
        for name in ("leaves", "saved"):
            total = np.zeros(len(held), np.int64)
            np.add.at(total, slots, column(name))
            sums.append(total)
        order = np.argsort(-depths, kind="stable")
        order = order[inside[order]]
        for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
            for total in sums:
                np.add.at(total, above[level], total[level])
        return pa.table({"one": one[held].view(np.int64), "two": two[held].view(np.int64), "leaves": sums[0], "saved": sums[1]})

    return add_up


def _later_segments(prefixes: DataFrame, values: DataFrame, segment_turns: int) -> DataFrame:
    """What the later segments of a conversation add to the last turn of each earlier one."""
    segment = F.expr(f"(depth - 1) div {segment_turns}")
    parts = values.withColumn("segment", segment).where("segment > 0").groupBy("conv_id", "segment")
    later = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    sums = parts.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        "conv_id", (F.col("segment") * segment_turns).alias("depth"), *(F.sum(c).over(later).alias(c) for c in ("leaves", "saved"))
    )
    # Nodes that a conversation shares with a smaller one have no values of its own, so some segments may be missing.
    first = sums.groupBy("conv_id").agg(F.min_by(F.struct("leaves", "saved"), "depth").alias("whole"), F.min("depth").alias("from"))
    ends = prefixes.where(f"depth % {segment_turns} = 0").select("conv_id", "depth", *_DIGEST, *_PARENT)
    joined = ends.join(sums, ["conv_id", "depth"], "left").join(first, "conv_id")
    earlier = F.col("depth") < F.col("from")
    pick = lambda c: F.when(earlier, F.col(f"whole.{c}")).otherwise(F.coalesce(c, F.lit(0))).alias(c)
    return joined.select("conv_id", "depth", *_DIGEST, *_PARENT, pick("leaves"), pick("saved"))


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined pieces of every node; pieces of a node follow each other."""
    node, state = None, None

    def row():
        return pa.RecordBatch.from_pylist([{"one": node[0], "two": node[1], "ends_sha256": state.hexdigest()}])

    for batch in batches:
        for one, two, piece in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (one, two) != node:
                if node is not None:
                    yield row()
                node, state = (one, two), hashlib.sha256()
            else:
                state.update(b",")
            state.update(piece.encode())
    if node is not None:
        yield row()


def _ends(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """For every node at which conversations end, the hash of their ids in ascending order.

    Ids are joined in pieces of one id range, so that a node at which very many
    conversations end is never gathered; its pieces are hashed in passing.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*_DIGEST), "depth").alias("last"))
    all_ends = members.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in _DIGEST), F.shiftright("conv_id", 16).alias("range")
    )
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = all_ends.groupBy(*_DIGEST, "range").agg(F.array_join(ids, ",").alias("piece"))
    in_order = pieces.repartition(*_DIGEST).sortWithinPartitions(*_DIGEST, "range").select(*_DIGEST, "piece")
    return in_order.mapInArrow(_hashed_ids, "one long, two long, ends_sha256 string")


def trie_nodes(
    numbered: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """The prefix trie of turns given as by ``number_turns``; see ``prefix_trie``.

    ``position`` only orders the turns of a conversation and may have gaps.
    """
    prefixes = _in_sequence(numbered, ["position"]).drop("turn_one", "turn_two").checkpoint()
    members = prefixes.select("conv_id").distinct()
    if conversations is not None:
        given = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        members = members.unionByName(given).distinct()
    members = members.checkpoint()

    found = prefixes.groupBy(*_DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", *_PARENT, "chars")),
    )
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in _DIGEST), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("depth"), *(F.lit(None).cast("long").alias(c) for c in (*_PARENT, "chars")),
    )
    found = found.unionByName(root).checkpoint()
    children = found.where("depth > 0").groupBy(*(F.col(p).alias(d) for p, d in zip(_PARENT, _DIGEST, strict=True))).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = found.join(children, _DIGEST, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    values = nodes.where("depth > 0").select(
        "conv_id", "depth", *_DIGEST, *_PARENT,
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    zero = F.lit(0).cast("long")
    paths = prefixes.select("conv_id", "depth", *_DIGEST, *_PARENT, zero.alias("leaves"), zero.alias("saved"))
    shards = max(1, -(-prefixes.count() // shard_rows))
    shard = F.pmod(F.xxhash64("conv_id", F.expr(f"(depth - 1) div {segment_turns}")), F.lit(shards))
    rows = paths.unionByName(values).unionByName(_later_segments(prefixes, values, segment_turns)).withColumn("shard", shard)
    partial = rows.groupBy("shard").applyInArrow(_subtree_sums(segment_turns), "one long, two long, leaves long, saved long")
    sums = partial.groupBy(*_DIGEST).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    whole = values.agg(F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    sums = sums.unionByName(whole.select(*(zero.alias(c) for c in _DIGEST), "n_leaves", "saved_tokens"))

    above = nodes.where("n_children > 0").select(
        *(F.col(d).alias(p) for p, d in zip(_PARENT, _DIGEST, strict=True)), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("weight")
    )
    below = join_facts(nodes.where("depth > 0").select(*_DIGEST, *_PARENT), above, _PARENT, "weight").select(*_DIGEST, "parent_conv_id")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (
        nodes.join(sums, _DIGEST)
        .join(below, _DIGEST, "left")
        .join(_ends(prefixes, members), _DIGEST, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the root without turns to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns do
    no harm.  ``conversations`` may list further ``conv_id`` values, which then
    count as conversations without turns.  Columns, all but the last of type long:

    * ``conv_id``: the smallest conversation that starts this way; with ``depth``, the number of turns, it names the node
    * ``parent_conv_id``: the same of the beginning one turn shorter; null at the root
    * ``n_convs``: conversations that start this way
    * ``n_children``, ``n_leaves``: nodes one turn longer, and nodes without children below or at this one
    * ``saved_tokens``: characters that need no second copy below this node, itself included: each node's
      last text counts for all its conversations but one
    * ``ends_sha256``: SHA-256 of the comma-joined ids of the conversations that end here

    See ``number_turns`` for nulls, ties and repeated rows.  Without any
    conversation the result is empty.
    """
    return trie_nodes(number_turns(turns), conversations)
