"""Prepare a document collection for training a language model.

Five stages turn ``documents`` into packed token sequences: drop texts in no
known language, keep one document of each group of near duplicates, drop
documents that contain benchmark passages, mask personal data, and pack the
rest.  Each stage works on what its predecessor kept.

    from corpus_pipeline import run
    sequences = run(spark, "hdfs:///corpus")

The folder holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.decontaminate import SEED_WORDS, benchmark_overlaps
from shelfmatch.llm.languages import identify_languages, learn_trigrams
from shelfmatch.llm.near_dedup import near_duplicates
from shelfmatch.llm.packing import pack, word_bpe_path
from shelfmatch.llm.private_data import mask_private_data
from shelfmatch.session import saved


# A name that no column of the documents should have.
KEY = "_pipeline_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row, ``KEY``, in the order of ``doc_id`` with nulls last.

    Ids serve as keys where none is null or repeated.  Otherwise the rows are numbered and written, so the numbers stay.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    # Numbers from before the sort spread the rows of one id over many tasks.
    ordered = docs.withColumn(KEY, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), KEY)
    return saved(ordered.withColumn(KEY, F.monotonically_increasing_id()), "rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not among the dropped ones, without their key."""
    return rows.join(saved(dropped.select(KEY).distinct(), "dropped"), KEY, "left_anti").drop(KEY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no labelled language.

    The collection's own ``lang`` column labels the examples; without any label nothing is dropped.
    """
    model = learn_trigrams(docs)
    if not model.languages:
        return docs
    rows = _keyed(docs)
    found = identify_languages(rows, model, KEY, "text", F.col("source"), F.col("lang"))
    return _without(rows, found.where("not known"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group; documents without words stand alone."""
    rows = _keyed(docs)
    return _without(rows, near_duplicates(rows, KEY).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of ``benchmark``; items of a few words occur in clean texts too."""
    rows = _keyed(docs)
    found = benchmark_overlaps(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), KEY)
    return _without(rows, found.where(F.col("words") >= SEED_WORDS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by markers and correct ``n_chars`` of the texts changed."""
    masked = mask_private_data(docs.withColumn("_length", F.length("text").cast("long")))
    length = F.when(F.length("text") != F.col("_length"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 2048 tokens; one row for each piece of a document."""
    return pack(docs, word_bpe_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stage's result written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
