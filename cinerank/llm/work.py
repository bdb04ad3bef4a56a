"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import fresh_dir
from cinerank.sources.store import small_side, write_table

__all__ = ["documents", "small_side", "stored"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files every executor can reach: a lost
    executor costs a re-read, not a recomputation, and a result used twice is
    computed once.
    """
    path = fresh_dir(df.sparkSession, "corpus", name)
    write_table(df, path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
