"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import run_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the shared folder, and read back.

    This cuts the lineage: later jobs read the files even if executors that
    computed them are gone. The shuffle files behind ``df`` are dropped as
    soon as the write ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
