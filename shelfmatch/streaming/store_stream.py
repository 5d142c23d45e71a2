"""Applying the change feed to the document store as a stream.

Each micro-batch of change rows is reduced to its winning version per path
(deletions included) and written as one folder of a change log,
``<state>/changes/batch=<id>``.  The current store is the per-path winner over
the initial store and the whole log.  Because the winner is a maximum under a
total order, batch boundaries, arrival order, late rows and redelivered rows
cannot change the result.

Restarts: the stream's progress is checkpointed in ``<state>/checkpoint``; a
batch that is replayed after a stop finds its log folder marked as complete and
writes nothing; one stopped midway writes its rows again, which changes nothing.

The log grows with the feed.  ``compact_log`` folds it into ``<state>/merged``, and
from then on reading the store takes only later batches; the folders of earlier ones
are no longer read and may be deleted.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmatch.plans import sinks
from shelfmatch.session import run_folder
from shelfmatch.sources import store as store_src
from shelfmatch.sources.tables import DOC_UPDATES, VOLUME_DOCS, read_table, read_table_stream

CHANGES = "changes"
MERGED = "merged"
CHECKPOINT = "checkpoint"


def merge_changes(spark: SparkSession, updates: DataFrame, state: str, batch_id: int) -> bool:
    """Merge one batch of change rows into the store kept at ``state`` (batch or stream alike).

    Only the batch's per-path winners are written.  A batch id already
    merged is skipped, and merging the same rows again under a new id leaves
    the store unchanged, because the store is a per-path maximum.
    """
    target = f"{state}/{CHANGES}/batch={batch_id:020d}"
    return sinks.publish_once(spark, store_src.winning_versions(updates), target)


def change_log_writer(state: str):
    """The ``foreachBatch`` function that appends one batch's winners to the change log."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_changes(batch.sparkSession, batch, state, batch_id)

    return apply_batch


def start_change_stream(updates: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Start merging a streaming change feed ``(path, op, modified, content)`` into the log at ``state``."""
    writer = (
        updates.select("path", "op", "modified", "content")
        .writeStream.foreachBatch(change_log_writer(state))
        .option("checkpointLocation", f"{state}/{CHECKPOINT}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_store(spark: SparkSession, store: DataFrame, state: str) -> DataFrame:
    """The store with every logged change applied: ``(path, modified, content)``.

    ``store`` is the table that the stream started with; once the log has been compacted it is not read.
    """
    merged, log = _merged_and_log(spark, state)
    if merged is not None:
        versions = merged if log is None else store_src.merged_versions(merged, log)
        return versions.where(F.col("op") == store_src.OP_UPSERT).select("path", "modified", "content")
    return store.select("path", "modified", "content") if log is None else store_src.store_upsert(store, log)


def _merged_and_log(spark: SparkSession, state: str, batches: list[str] | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """The last compacted versions, and the batches logged since, or those of them named; None where there are none."""
    done = [name for name in sinks.child_folders(spark, f"{state}/{MERGED}") if sinks.is_complete(spark, f"{state}/{MERGED}/{name}")]
    last = done[-1].removeprefix("through=") if done else ""
    batches = sinks.child_folders(spark, f"{state}/{CHANGES}") if batches is None else batches
    later = [name for name in batches if name.removeprefix("batch=") > last]
    merged = spark.read.parquet(f"{state}/{MERGED}/{done[-1]}") if done else None
    log = spark.read.parquet(*[f"{state}/{CHANGES}/{name}" for name in later]).select("path", "op", "modified", "content") if later else None
    return merged, log


def compact_log(spark: SparkSession, store: DataFrame, state: str) -> bool:
    """Fold the batches logged so far into one table of winning versions; returns whether there were any.

    A batch still being written, or stopped midway, stays in the log with all
    later ones, since its remaining rows are yet to come.
    """
    whole = lambda name: sinks.is_complete(spark, f"{state}/{CHANGES}/{name}")
    batches = list(takewhile(whole, sinks.child_folders(spark, f"{state}/{CHANGES}")))
    merged, log = _merged_and_log(spark, state, batches)
    if log is None:
        return False
    base = store.select("path", F.lit(store_src.OP_UPSERT).alias("op"), "modified", "content") if merged is None else merged
    sinks.write_table(store_src.merged_versions(base, log), f"{state}/{MERGED}/through={batches[-1].removeprefix('batch=')}")
    return True


def compact_store(spark: SparkSession, store: DataFrame, state: str, output: str) -> None:
    """Write the current store as a new table at ``output``."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    current_store(spark, store, state).write.parquet(staging)
    sinks.publish(spark, staging, output)


def streaming_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``doc_updates`` of a table folder into ``volume_docs`` and return the final store."""
    state = run_folder(spark, "store-stream")
    updates = read_table_stream(spark, folder, DOC_UPDATES)
    start_change_stream(updates, state).awaitTermination()
    return current_store(spark, read_table(spark, folder, VOLUME_DOCS), state)
