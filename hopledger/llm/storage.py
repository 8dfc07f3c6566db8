"""Reading input tables and storing intermediate ones in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopledger.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from the files, so that a lost executor costs at most its running
    tasks and nothing before this point is computed twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
