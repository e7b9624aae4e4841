"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from episcope.session import is_directory, table_root

# The file source forgets and ignores files older than this against the newest one; copied files keep their old times.
MAX_FILE_AGE = "36500d"


def _plain_path(path: str) -> Column:
    """Local files are listed both as ``file:/x`` and as ``file:///x``."""
    return F.regexp_replace(path, "^file:/+", "/").alias("path")


def kept_root(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder where ``job`` keeps its tables and progress for these sources.

    New files in a landing folder are added to what is kept. Once a file that
    was read is gone or replaced, the job starts again in a new folder.
    """
    first = table_root(spark, job, *sources)
    folders = [source for source in sources if is_directory(spark, source)]
    if not folders:
        return first
    root = first
    for n in count(2):
        if not is_directory(spark, f"{first}-{n}"):
            break
        root = f"{first}-{n}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders).select(
        _plain_path("_metadata.file_path"), F.unix_millis("_metadata.file_modification_time").alias("time"),
        F.col("_metadata.file_size").alias("size"))
    listed, progress = f"{root}/source-files", f"{root}/_checkpoint/sources/0"
    known = spark.read.schema(files.schema).parquet(listed) if is_directory(spark, listed) else files.limit(0)
    if is_directory(spark, progress):
        entry = F.from_json("value", "path string, timestamp long")
        read = spark.read.text(progress).filter("value like '{%'").select(entry.alias("e"))
        read = read.select(_plain_path("e.path"), F.col("e.timestamp").alias("time"), F.lit(None).cast("long").alias("size"))
    else:
        read = files.limit(0)
    now = files.select("path", F.col("time").alias("_time"), F.col("size").alias("_size"))
    changed = known.unionByName(read).join(now, "path", "left").filter("_time is null or _time != time or _size != size")
    if not changed.isEmpty():
        root, fresh = f"{first}-{n}", files
    else:
        fresh = files.join(known.select("path"), "path", "left_anti")
    if not fresh.isEmpty():
        fresh.write.mode("append").parquet(f"{root}/source-files")
    return root


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path``, a landing folder or a single file.

    The file source takes folders; a single file is addressed through a glob
    that matches exactly that file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def start(df: DataFrame, root: str, handler, available_now: bool = True) -> StreamingQuery:
    """Hand the batches of ``df`` to ``handler``, keeping the progress under ``root``."""
    writer = df.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
