"""Writing tables: whole snapshots, idempotent appends and date layouts.

A snapshot is a new folder holding one Parquet table per name. Its manifest,
written last, lists the tables and their row counts; a snapshot without a
manifest is incomplete and must not be read. Nothing is ever written over a
folder that the same job reads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopledger.session import new_work_dir

MANIFEST = "_manifest"
# Tables of a snapshot that are written at the same time.
WRITTEN_TOGETHER = 4


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, by: str | None = None) -> dict[str, int]:
    """Write every table under ``root`` (which must not exist yet), then the
    manifest. Returns the row count written per table.

    Several tables are written at a time, each in a folder per value of the column ``by`` if one is given. Rows are
    counted as they are written.
    """
    if _exists(spark, root):
        raise FileExistsError(f"snapshot folder {root} already exists")

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        (writer.partitionBy(by) if by else writer).parquet(table_dir(root, name))
        return name, seen.get["rows"]

    with ThreadPoolExecutor(WRITTEN_TOGETHER) as pool:
        written = dict(pool.map(write, tables.items()))
    manifest = spark.createDataFrame(list(written.items()), "table_name string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{MANIFEST}")
    return written


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a published snapshot."""
    if not _exists(spark, f"{root.rstrip('/')}/{MANIFEST}"):
        raise FileNotFoundError(f"snapshot {root} is not published")
    return spark.read.parquet(table_dir(root, name))


def publish(spark: SparkSession, purpose: str, tables: dict[str, DataFrame], by: str | None = None) -> dict[str, DataFrame]:
    """Write tables as a new snapshot in the shared work folder and return them as read back."""
    root = new_work_dir(spark, purpose)
    write_snapshot(spark, tables, root, by)
    return {name: spark.read.schema(df.schema).parquet(table_dir(root, name)).select(df.columns) for name, df in tables.items()}


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows whose key is not yet in the table at ``path``.

    Only new files are added; existing files are never rewritten. Repeating
    the same append, for example after a failed run, adds nothing.
    """
    if _exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path).select(*key)
        rows = rows.join(existing, key, "left_anti")
    new_rows = rows.dropDuplicates(key).persist()
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(path)
    new_rows.unpersist()
    return n


def write_by_month(df: DataFrame, date_col: str, path: str, order_cols: list[str],
                   partitions: int | None = None) -> None:
    """Write ``df`` with one folder per month of ``date_col``, rows sorted by
    ``date_col`` and ``order_cols`` within each month.

    Rows are range-partitioned on the sort key, so a busy month is spread over
    several tasks (each writing a sorted, non-overlapping slice) instead of
    one. Without ``partitions`` their number is the session's shuffle
    partitions, which adaptive execution merges down to what the data fill.
    """
    t = df.withColumn("month", F.trunc(F.col(date_col), "month"))
    count = [partitions] if partitions else []
    (t.repartitionByRange(*count, date_col, *order_cols)
      .sortWithinPartitions(date_col, *order_cols)
      .write.mode("errorifexists").partitionBy("month").parquet(path))
