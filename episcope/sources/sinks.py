"""Writing tables: partitioned Parquet loads, CSV reports and versioned tables.

A versioned table is a folder of ``version=N`` sub-folders, each a complete
copy of the table. A writer commits version N+1 from version N plus its
changes; readers take the highest committed version. It suits small tables;
``episcope.sources.batches`` keeps large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.session import is_directory

# Files that a task keeps open at once; with more partitions than that it sorts the rest of its rows.
OPEN_FILES = 100


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_unsorted(df: DataFrame, path: str, partition_by: str) -> None:
    """Write each task's rows to a file per value of a column with few values, without sorting them first."""
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_FILES))
    try:
        write_parquet(df, path, (partition_by,))
    finally:
        conf.set(name, before)


# Text is written as it is: outer spaces stay, and a quote inside a value is doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None, schema=None) -> DataFrame:
    """Read a written table back, restoring column order after partition columns.

    With its schema, a partitioned table that was written without any row reads as an empty one.
    """
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.select(*columns) if columns else df


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header row.

    Rows keep the order of ``df``: a sorted frame writes its ranges into part
    files in order. Dates are written ISO style.
    """
    (df.write.mode("overwrite")
       .options(**CSV_OPTIONS)
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
       .csv(path))


def folder_values(spark: SparkSession, root: str, kind: str, having: str = "") -> list[str]:
    """The values V of the folders ``kind=V`` right under ``root``, or of those that hold a file named ``having``."""
    if not is_directory(spark, root):
        return []
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    values = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{kind}="):
            if not having or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), having)):
                values.append(name.split("=", 1)[1])
    return values


def committed(spark: SparkSession, root: str, kind: str) -> list[int]:
    """The numbers N, in order, of the completely written folders ``kind=N`` under ``root``."""
    return sorted(int(n) for n in folder_values(spark, root, kind, "_SUCCESS"))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version of a versioned table."""
    versions = committed(spark, root, "version")
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/version={version}")


def commit_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version``, replacing a partial earlier attempt."""
    write_parquet(df, f"{root}/version={version}")
