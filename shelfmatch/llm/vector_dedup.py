"""Near-duplicate vectors by product quantisation.

Two vectors of one label are linked when their cosine reaches the threshold,
which on unit vectors is a greatest distance ``reach``.  The search runs over
coarse inverted lists whose members carry a residual code of one byte for each
subspace:

* A list is probed when a vector within ``reach`` of the query may well lie in it.
  That follows from the border between the query's own list and the other.  A
  vector across the border is only missed if it lies almost straight behind it:
  the step from the query must point there by more than ``BORDER_SIGMAS`` standard
  deviations of a random direction.  In up to 16 dimensions no vector is missed.
* Table lookups give the distance from a query to a member's code.  Members
  further off than ``reach`` plus their known coding error cannot be linked.
* What is left is decided by the exact cosine in double precision.

A crowd of almost equal vectors would still mean all its pairs.  Vectors with
one code that lie very close to the first of them form a *knot*, and knots are
compared by that first vector and their radius.  Only where the radius leaves
the answer open are the members compared themselves.

Centroids and codebooks are fitted on the driver to at most ``SAMPLE_ROWS``
vectors of each length; every vector is indexed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.links import spanning_links
from shelfmatch.operators.clusters import component_edges
from shelfmatch.session import checkpoint_dir

SAMPLE_ROWS = 20_000
SUBSPACES, CODES = 8, 256
ROWS_PER_LIST, MOST_LISTS = 1000, 4096
KNOT_RADIUS = 0.02
# Three in 100,000 random steps point further towards a border than this.
BORDER_SIGMAS = 4.0
# Most rows of either side in one comparison task.
BLOCK_ROWS = 4096
_QUERIES_AT_ONCE = 128
# Covers the rounding of table lookups in single precision.
_SLACK = 1e-4


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centroids, started from rows drawn with a fixed seed."""
    start = np.random.default_rng(0).permutation(len(rows))[:k]
    centres = rows[start].copy()
    for _ in range(rounds):
        own = _nearest(rows, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centroids and, for each subspace, the centroids of residuals."""

    centres: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        centres = k_means(rows, lists)
        residuals = rows - centres[_nearest(rows, centres)]
        return cls(centres, [k_means(part, CODES) for part in np.array_split(residuals, SUBSPACES, axis=1)])

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and coding error of each row."""
        lists = _nearest(rows, self.centres)
        parts = np.array_split(rows - self.centres[lists], SUBSPACES, axis=1)
        codes = np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], axis=1)
        missed = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(parts, self.books, codes.T, strict=True))
        return lists, codes.astype(np.uint8), np.sqrt(missed)

    def probes(self, row: np.ndarray, own: int, reach: float) -> np.ndarray:
        """Lists that may well hold a vector within ``reach`` of ``row``."""
        reach *= min(1.0, BORDER_SIGMAS / np.sqrt(len(row)))
        distance = ((self.centres - row) ** 2).sum(1)
        border = 2 * reach * np.sqrt(((self.centres - self.centres[own]) ** 2).sum(1))
        return np.flatnonzero(distance - distance[own] <= border + _SLACK)

    def distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every query to every code of one list, by table lookups."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        parts = np.array_split(queries - self.centres[number], SUBSPACES, axis=1)
        for part, book, code in zip(parts, self.books, codes.T, strict=True):
            table = (book**2).sum(1)[:, None] - 2 * book @ part.T + (part**2).sum(1)
            total += table.astype(np.float32)[code]
        return np.sqrt(np.maximum(total, 0)).T


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def _cosines(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The cosine of each pair of vectors; lengths may differ from pair to pair."""
    if not len(left):
        return np.empty(0)
    a, b = left.flatten().to_numpy(), right.flatten().to_numpy()
    starts = left.offsets.to_numpy()[:-1] - left.offsets[0].as_py()
    dot = lambda x, y: np.add.reduceat(x * y, starts)
    return dot(a, b) / np.sqrt(dot(a, a)) / np.sqrt(dot(b, b))


def _encode(quantisers: dict[int, Quantiser], reach: float):
    """Rows of ``(id, label, size, vector)`` with their list, code, error and the lists to probe."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                quantiser, rows = quantisers[int(size)], _unit(part.column(3))
                lists, codes, errors = quantiser.encode(rows)
                probes = [quantiser.probes(r, o, reach + 2 * KNOT_RADIUS) for r, o in zip(rows, lists, strict=True)]
                added = [pa.array(lists, pa.int32()), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors), pa.array(probes, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "list", "code", "error", "probes"])

    return encode


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of each vector to the first one of its code."""
    for batch in batches:
        away = np.sqrt(np.maximum(2 - 2 * _cosines(batch.column(1), batch.column(2)), 0))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(away)], ["id", "first", "away"])


_FOUND = "src long, dst long, n long, open boolean"


def _compare(quantisers: dict[int, Quantiser], cosine: float, reach: float):
    """Compare the queries of a block with its stored knots.

    Returns counts ``(knot, null, links)``, links ``(src, dst, null)`` that join
    what is linked in the block, and pairs of knots left ``open``.
    """

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        asked = block.column("query").to_numpy()
        stored, queries = block.filter(pa.array(~asked)), block.filter(pa.array(asked))
        found: list[tuple[np.ndarray, ...]] = []
        if len(stored) and len(queries):
            size, number = stored.column("size")[0].as_py(), stored.column("list")[0].as_py()
            y, x = (_unit(t.column("vector").combine_chunks()) for t in (stored, queries))
            y_id, x_id = (t.column("knot").to_numpy() for t in (stored, queries))
            y_radius, x_radius = (t.column("radius").to_numpy() for t in (stored, queries))
            members, errors = stored.column("members").to_numpy(), stored.column("error").to_numpy()
            codes = np.frombuffer(b"".join(stored.column("code").to_pylist()), np.uint8).reshape(len(stored), -1)
            left, right = [], []
            for i in range(0, len(x), _QUERIES_AT_ONCE):
                part = slice(i, i + _QUERIES_AT_ONCE)
                spare = x_radius[part][:, None] + y_radius[None]
                near = quantisers[size].distances(x[part], number, codes) <= reach + errors[None] + spare + _SLACK
                q, s = np.nonzero(near)
                q += i
                other = x_id[q] != y_id[s]
                q, s = q[other], s[other]
                dot, spare = (x[q] * y[s]).sum(1), x_radius[q] + y_radius[s]
                away = np.sqrt(np.maximum(2 - 2 * dot, 0))
                sure = np.where(spare == 0, dot >= cosine, away <= reach - spare - _SLACK)
                unsure = (spare > 0) & ~sure & (away <= reach + spare + _SLACK)
                links = np.bincount(q[sure], weights=members[s[sure]], minlength=len(x)).astype(np.int64)
                counted = np.flatnonzero(links)
                found.append((x_id[counted], np.full(len(counted), -1), links[counted], np.zeros(len(counted), bool)))
                found.append((x_id[q[unsure]], y_id[s[unsure]], np.zeros(unsure.sum(), np.int64), np.ones(unsure.sum(), bool)))
                left.append(x_id[q[sure]])
                right.append(y_id[s[sure]])
            src, dst = spanning_links(np.concatenate(left), np.concatenate(right))
            found.append((src, dst, np.zeros(len(src), np.int64), np.zeros(len(src), bool)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3 + [np.empty(0, bool)]
        return pa.table(dict(zip(["src", "dst", "n", "open"], columns, strict=True)))

    return compare


def _members_linked(cosine: float):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = _cosines(batch.column(4), batch.column(5)) >= cosine
            yield batch.select([0, 1, 2, 3]).filter(pa.array(keep))

    return linked


def _blocks(knots: DataFrame) -> DataFrame:
    """Stored knots and queries by list, both sides of a large list cut into parts that meet pairwise."""
    key = ["label", "size", "list"]
    queries = knots.withColumn("list", F.explode("probes")).withColumn("query", F.lit(True))
    sides = knots.withColumn("query", F.lit(False)).unionByName(queries).drop("probes")
    parts = lambda query: F.ceil(F.count_if(F.col("query") == F.lit(query)) / BLOCK_ROWS).cast("int")
    sizes = sides.groupBy(*key).agg(parts(False).alias("stored_parts"), parts(True).alias("query_parts"))
    own = lambda n: F.pmod(F.xxhash64("knot"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cut = sides.join(sizes.where("stored_parts > 0 and query_parts > 0"), key)
    stored = cut.where("not query").withColumn("stored_part", own("stored_parts")).withColumn("query_part", every("query_parts"))
    asked = cut.where("query").withColumn("query_part", own("query_parts")).withColumn("stored_part", every("stored_parts"))
    return stored.unionByName(asked).drop("stored_parts", "query_parts")


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98
) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable by links, the vector's own included, and ``kept``
    marks the vector that stays.  Vectors without a label, null, empty or zero
    vectors, and those with a null or non-finite component link with nothing;
    nor do vectors of different lengths.  Rows that repeat an id are vectors of
    their own, linked with each other.
    """
    spark: SparkSession = vectors.sparkSession
    checkpoint_dir(spark)
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    usable = F.col("label").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad) & F.exists("vector", lambda v: v != 0)
    valid = rows.where(usable).select("id", "label", F.size("vector").alias("size"), "vector")

    counts = {r["size"]: r["count"] for r in valid.groupBy("size").count().collect()}
    quantisers = {}
    for size, n in counts.items():
        share = min(1.0, SAMPLE_ROWS / n)
        drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)
        sample = valid.where((F.col("size") == size) & drawn).select("vector").limit(2 * SAMPLE_ROWS).toArrow()
        sample = sample if len(sample) else valid.where(F.col("size") == size).select("vector").limit(SAMPLE_ROWS).toArrow()
        lists = min(MOST_LISTS, n // ROWS_PER_LIST + 1)
        quantisers[size] = Quantiser.fit(_unit(sample.column(0).combine_chunks()), lists)

    schema = "id long, label string, size int, vector array<double>, list int, code binary, error double, probes array<int>"
    coded = valid.withColumn("label", F.col("label").cast("string")).mapInArrow(_encode(quantisers, reach), schema).checkpoint()
    cell = ["label", "size", "list", "code"]
    firsts = coded.groupBy(*cell).agg(F.min("id").alias("first"), F.min_by("vector", "id").alias("first_vector"))
    spread = coded.join(firsts, cell).select("id", "vector", "first_vector", "first").mapInArrow(_spread, "id long, first long, away double")
    tied = F.col("away") <= KNOT_RADIUS
    placed = spread.select("id", F.when(tied, F.col("first")).otherwise(F.col("id")).alias("knot"), F.when(tied, F.col("away")).otherwise(0.0).alias("away"))
    members = placed.groupBy("knot").agg(F.count(F.lit(1)).alias("members"), F.max("away").alias("radius"))
    knots = coded.dropDuplicates(["id"]).withColumnRenamed("id", "knot").join(members, "knot").checkpoint()

    found = (
        _blocks(knots)
        .groupBy("label", "size", "list", "stored_part", "query_part")
        .applyInArrow(_compare(quantisers, cosine, reach), _FOUND)
        .checkpoint()
    )
    sides = coded.select("id", "vector").join(placed.select("id", "knot"), "id")
    open_pairs = found.where("open").select(F.col("src").alias("one"), F.col("dst").alias("two")).distinct()
    compared = (
        open_pairs.join(sides.select(F.col("knot").alias("one"), F.col("id").alias("src"), F.col("vector").alias("a")), "one")
        .join(sides.select(F.col("knot").alias("two"), F.col("id").alias("dst"), F.col("vector").alias("b")), "two")
        .select("one", "two", "src", "dst", "a", "b")
    )
    single = compared.mapInArrow(_members_linked(cosine), "one long, two long, src long, dst long").checkpoint()

    links = found.where("not open and dst >= 0").select("src", "dst").unionByName(single.select(F.col("one").alias("src"), F.col("two").alias("dst")))
    components = component_edges(spark, links).select(F.col("src").alias("knot"), F.col("dst").alias("component_id"))
    counted = found.where("dst < 0").groupBy(F.col("src").alias("knot")).agg(F.sum("n").alias("by_knot"))
    by_member = single.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("by_member"))
    knotted = members.join(counted, "knot", "left").join(components, "knot", "left")
    linked = placed.join(knotted, "knot").join(by_member, "id", "left")
    none = F.lit(0).cast("long")
    result = linked.select(
        "id",
        (F.col("members") - 1 + F.coalesce("by_knot", none) + F.coalesce("by_member", none)).alias("n_links"),
        F.coalesce("component_id", "knot").alias("component_id"),
    ).unionByName(rows.where(~F.coalesce(usable, F.lit(False))).select("id", none.alias("n_links"), F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("component_id") == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings`` of equal label at cosine 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
