"""Shared plumbing: typed file streams, keyed upsert tables and run helpers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hopledger.sources.schemas import SCHEMAS

# Folder prefix of merged versions; no column, so partition discovery passes them by.
MERGED = "merged-"


def read_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of ``table`` at ``path`` (a folder or a glob) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_version(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as version ``batch_id``. A re-run of the
    same batch after a failure replaces exactly that version."""
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{table_path.rstrip('/')}/_batch={batch_id}")


def read_versions(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table_path).parquet(f"{table_path.rstrip('/')}/_batch=*")


def _merges(spark: SparkSession, table_path: str) -> list[int]:
    """Batches at which all versions up to then were merged into one table."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{MERGED}*/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [int(f.getPath().getParent().getName().removeprefix(MERGED)) for f in store.globStatus(pattern) or []]


def _latest(spark: SparkSession, table_path: str, key: list[str], before: int | None = None,
            deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The latest version of every key with its batch, read from the last merge (of a
    batch under ``before``) and the versions written since. ``deal`` spreads what is read over tasks."""
    t = read_versions(spark, table_path)
    merges = [n for n in _merges(spark, table_path) if before is None or n < before]
    if merges:
        merged = spark.read.schema(t.schema).parquet(f"{table_path.rstrip('/')}/{MERGED}{max(merges)}")
        t = t.where(F.col("_batch") > max(merges)).unionByName(merged)
    t = deal(t) if deal else t
    w = Window.partitionBy(*key).orderBy(F.desc("_batch"))
    return t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def current_rows(spark: SparkSession, table_path: str, key: list[str], deal: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The latest version of every key of an upsert table; ``deal`` spreads its rows over tasks."""
    return _latest(spark, table_path, key, deal=deal).drop("_batch")


def upsert(df: DataFrame, table_path: str, key: list[str], batch_id: int, merge_every: int = 50) -> None:
    """Write one micro-batch's rows as the latest version of their keys.

    Every ``merge_every`` batches all versions are merged into one table, so
    that later reads take that table and at most ``merge_every`` versions.
    """
    write_version(df, table_path, batch_id)
    if batch_id % merge_every == merge_every - 1:
        latest = _latest(df.sparkSession, table_path, key, before=batch_id)
        latest.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{MERGED}{batch_id}")


def append_days(rows: DataFrame, table_path: str, day: str, batch_id: int) -> None:
    """Write one micro-batch's rows in a folder per month, in day order, so that
    reading some days opens only their months' files and skips other days in them."""
    (rows.withColumn("_month", F.trunc(day, "month")).hint("rebalance", "_month")
     .sortWithinPartitions("_month", day)
     .write.mode("overwrite").partitionBy("_month").parquet(f"{table_path}/_batch={batch_id}"))


def read_days(spark: SparkSession, table: str, table_path: str, day: str, days: list[date]) -> DataFrame:
    """The rows of ``table`` that ``append_days`` has kept for these days; none if nothing came yet."""
    stored = StructType([*SCHEMAS[table], StructField("_month", DateType())])
    months = sorted({d.replace(day=1) for d in days if d})
    return read_versions(spark, table_path, stored).where(F.col("_month").isin(months) & F.col(day).isin(days)) \
        .select(*SCHEMAS[table].fieldNames())


def run_to_end(query) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
