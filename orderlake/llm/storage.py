"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps survive lost executors without repeating
    the work, and read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which follows the input's size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
