"""Order-based numbering and scans that never funnel a whole table through
one task.

A global ``row_number`` or an unpartitioned running window puts every row in
a single partition. Here rows are cut into buckets of consecutive key values,
each bucket is numbered (or scanned) on its own, and a small per-bucket
summary, one row per bucket, supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(df: DataFrame, order_col: str, start_after, out_col: str = "n",
                   bucket_width: int = 1 << 16, then_by: tuple[str, ...] = ()) -> DataFrame:
    """Number rows 1, 2, ... by the integer ``order_col`` (ties ordered by
    ``then_by``, which together with it must be unique) and add ``start_after``.

    Keys are cut into buckets of ``bucket_width`` consecutive values: rows are
    numbered within their bucket, and each bucket is offset by the row counts
    of all earlier buckets (one small row per bucket). Buckets are a pure
    function of the key, so a re-run or a retried task yields the same ids
    whatever the partitioning or arrival order.
    """
    t = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint"))
    local = t.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col, *then_by)))
    sizes = t.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_bucket", "_offset")
    start = start_after if hasattr(start_after, "_jc") else F.lit(start_after)
    return local.join(offsets, "_bucket").withColumn(
        out_col, (start + F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_bucket", "_local", "_offset")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       bucket_width: int = 1 << 16) -> DataFrame:
    """For each row, the maximum of ``value_col`` over rows with a smaller
    ``order_col`` (an integer), NULL for the first row.

    Rows are cut into buckets of ``bucket_width`` consecutive keys: a window
    within each bucket, plus the running maximum of the bucket maxima (one row
    per bucket) for everything before the bucket.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    t = df.withColumn("_bucket", b)
    within = t.withColumn(
        "_in", F.max(value_col).over(
            Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    )
    per_bucket = t.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    prior = per_bucket.withColumn(
        "_before", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", "_before")
    return within.join(prior, "_bucket", "left").withColumn(
        out_col, F.greatest(F.col("_in"), F.col("_before"))
    ).drop("_bucket", "_in", "_before")


def running_sum(df: DataFrame, part_cols: list[str], order_col: str, value_col: str, out_col: str,
                bucket_width: int = 1 << 12, inclusive: bool = True) -> DataFrame:
    """Running sum of ``value_col`` per ``part_cols`` in ``order_col`` (an
    integer, unique within a partition) order.

    Each key's rows are cut into buckets of ``bucket_width`` consecutive
    order values: a window inside each (key, bucket), plus a running sum of
    the bucket totals (one row per bucket). A key holding a large share of
    all rows is therefore spread over many window partitions.
    """
    b = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    t = df.withColumn("_bucket", b)
    frame_end = Window.currentRow if inclusive else -1
    within = t.withColumn(
        "_in", F.coalesce(F.sum(value_col).over(
            Window.partitionBy(*part_cols, "_bucket").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)), F.lit(0)))
    totals = t.groupBy(*part_cols, "_bucket").agg(F.sum(value_col).alias("_bt"))
    before = totals.withColumn(
        "_before", F.coalesce(F.sum("_bt").over(
            Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).drop("_bt")
    return within.join(before, [*part_cols, "_bucket"], "left").withColumn(
        out_col, F.col("_in") + F.col("_before")).drop("_bucket", "_in", "_before")


def running_total(df: DataFrame, part_cols: list[str], buckets: list[str], order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Running sum of ``value_col`` per ``part_cols``, up to and including each row, in (``buckets``, ``order_cols``) order.

    ``buckets`` cut a key's rows into consecutive stretches and hold no nulls. As in ``running_sum``, each
    stretch is summed by itself and one row per stretch carries the totals over.
    """
    upto = Window.partitionBy(*part_cols, *buckets).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*part_cols).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*part_cols, *buckets).agg(F.sum(value_col).alias("_sum"))
    before = totals.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    return (df.withColumn("_within", F.coalesce(F.sum(value_col).over(upto), F.lit(0))).join(before, [*part_cols, *buckets])
            .withColumn(out_col, F.col("_within") + F.col("_before")).drop("_within", "_before"))
