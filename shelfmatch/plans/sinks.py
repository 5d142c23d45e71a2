"""Writing report folders so that a stopped run leaves nothing that looks complete.

A job's output folder holds its report as text part files and, when they
have entries, the error reports ``volume_errors.txt`` and
``meta_errors.txt`` as folders of part files inside it.  Everything is first
written into a hidden staging folder next to the output, and the staging
folder is renamed to the output name only after the last write succeeded.
A run stopped midway therefore leaves at most a hidden staging folder, never
a partial output; a rerun writes a fresh staging folder and gives the same
result.  The output folder must not exist beforehand.

File system calls go through Hadoop's FileSystem API of the session, so the
same code works for local paths, HDFS and object stores.  Where a rename is
a copy, a run stopped during it leaves part of the output under the final
name; an output is therefore whole only once it holds the marker file
``_COMPLETE``, which is written last (see ``is_complete``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOLUME_ERRORS = "volume_errors.txt"
META_ERRORS = "meta_errors.txt"
COMPLETE = "_COMPLETE"
LINES = "lines.parquet"
ERRORS = "errors.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def staging_folder(output: str) -> str:
    """A fresh hidden folder next to ``output`` for this run's files."""
    parent, _, name = output.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{uuid.uuid4().hex}" if parent else f".{name}.staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging: str, output: str) -> None:
    """Rename the finished ``staging`` folder to ``output``; fails if ``output`` exists."""
    fs, src = _hadoop_path(spark, staging)
    _, dst = _hadoop_path(spark, output)
    if fs.exists(dst):
        raise FileExistsError(f"output folder already exists: {output}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {output}")
    mark_complete(spark, output)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker that tells a whole output from one left by a stopped run."""
    fs, marker = _hadoop_path(spark, f"{folder.rstrip('/')}/{COMPLETE}")
    fs.create(marker, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether the run that wrote ``folder`` reached its end."""
    return path_exists(spark, f"{folder.rstrip('/')}/{COMPLETE}")


def write_table(df: DataFrame, output: str, **options: str) -> None:
    """Write ``df`` as a Parquet table to the new folder ``output``, all or nothing; ``options`` go to the writer."""
    spark = df.sparkSession
    require_new_output(spark, output)
    staging = staging_folder(output)
    df.write.options(**options).parquet(staging)
    publish(spark, staging, output)


def write_split(df: DataFrame, column: str, tables: list[str], folder: str) -> None:
    """Write ``df`` once and leave one Parquet table in ``folder`` for each value of ``column`` named in ``tables``.

    The rows are computed once and never held by the executors.  A value
    without rows gives an empty table.
    """
    write_split_in_turn(df.sparkSession, [df], column, tables, folder)


def write_split_in_turn(spark: SparkSession, dfs: Iterable[DataFrame], column: str, tables: list[str], folder: str) -> None:
    """``write_split`` for the rows of all ``dfs``, one or more of one schema; each is written before the next is asked for."""
    parts = f"{folder.rstrip('/')}/_split"
    for df in dfs:
        df.write.mode("append").partitionBy(column).parquet(parts)
    for name in tables:
        part, target = f"{parts}/{column}={name}", f"{folder.rstrip('/')}/{name}"
        if not path_exists(spark, part):
            spark.createDataFrame([], df.drop(column).schema).write.parquet(target)
        elif not _hadoop_path(spark, part)[0].rename(_hadoop_path(spark, part)[1], _hadoop_path(spark, target)[1]):
            raise OSError(f"could not move {part}")
    _remove_own_folder(spark, parts)


def require_new_output(spark: SparkSession, output: str) -> None:
    """Fail before any work when ``output`` already exists."""
    if path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the single string column of ``lines`` as text part files into a new ``folder``."""
    lines.write.mode("errorifexists").text(folder)


def write_report(lines: DataFrame, folder: str) -> None:
    """Write the ``line`` column to the new ``folder`` as text and as the table ``lines.parquet``.

    A line break inside a value splits its line in the text; the table keeps the line whole.
    """
    require_new_output(lines.sparkSession, folder)
    table = f"{folder.rstrip('/')}/{LINES}"
    lines.write.parquet(table)
    lines.sparkSession.read.parquet(table).write.mode("append").text(folder)


def error_line() -> Column:
    """An error row as a report line: the input, a tab, then the message."""
    return F.concat(F.coalesce("input", F.lit("")), F.lit("\t"), F.col("error"))


def write_error_reports(errors: DataFrame, folder: str) -> list[str]:
    """Write ``volume_errors.txt`` (stage id) and ``meta_errors.txt`` (other stages) into ``folder``.

    Both reports come from one write partitioned by report name, so a report
    with no rows gets no folder; the partition folders are then renamed to the
    report names.  The table ``errors.parquet`` holds the same rows with input
    and message apart, whole also where an input has line breaks; without any
    error there is no table.  The names of the written reports are returned.
    """
    spark = errors.sparkSession
    table, parts = f"{folder.rstrip('/')}/{ERRORS}", f"{folder.rstrip('/')}/_error_reports"
    report = F.when(F.col("stage") == F.lit("id"), F.lit(VOLUME_ERRORS)).otherwise(F.lit(META_ERRORS))
    errors.select(report.alias("report"), "input", "error").write.parquet(table)
    rows = spark.read.parquet(table)
    if rows.isEmpty():
        _remove_own_folder(spark, table)
        return []
    rows.select(error_line().alias("value"), "report").write.partitionBy("report").text(parts)
    written = []
    for name in (VOLUME_ERRORS, META_ERRORS):
        part = f"{parts}/report={name}"
        if path_exists(spark, part):
            fs, src = _hadoop_path(spark, part)
            _, dst = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}")
            if not fs.rename(src, dst):
                raise OSError(f"could not move {part}")
            written.append(name)
    _remove_own_folder(spark, parts)
    return written


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this module created moments ago in the same run (now holding only markers)."""
    fs, jpath = _hadoop_path(spark, folder)
    fs.delete(jpath, True)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """The report lines of a finished output folder, one row for each line as it was given."""
    return spark.read.parquet(f"{output.rstrip('/')}/{LINES}")


def read_error_reports(spark: SparkSession, output: str) -> DataFrame:
    """``(report, input, error)`` rows of a finished output folder; none when nothing failed."""
    table = f"{output.rstrip('/')}/{ERRORS}"
    if not path_exists(spark, table):
        return spark.createDataFrame([], "report string, input string, error string")
    return spark.read.parquet(table)


def publish_once(spark: SparkSession, df: DataFrame, target: str) -> bool:
    """Append ``df`` as Parquet to ``target`` unless an earlier attempt finished doing so.

    For logs in which repeated rows change nothing: an attempt stopped midway
    leaves no marker, so the next one writes all rows again next to its
    remains.  Returns whether anything was written.
    """
    if is_complete(spark, target):
        return False
    df.write.mode("append").parquet(target)
    mark_complete(spark, target)
    return True


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible sub-folders of ``folder`` (none when it does not exist)."""
    fs, jpath = _hadoop_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith((".", "_")):
            names.append(name)
    return sorted(names)
