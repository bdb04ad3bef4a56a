"""From raw documents to a training mix, in five stages.

Each stage is a function ``(spark, docs, folder)`` that returns the documents
it keeps.  ``run`` stores every stage's result in the shared work folder and
starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.decontaminate import keep_uncontaminated
from cinerank.llm.line_dedup import without_repeated_lines
from cinerank.llm.mixing import interleave
from cinerank.llm.quality import keep_good
from cinerank.llm.simhash import keep_one_of_each
from cinerank.llm.work import documents, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and their language's perplexity band."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; a document that
    has nothing else goes."""
    rest = without_repeated_lines(docs)
    return rest.where((F.col("n_removed") == 0) | (F.trim("text") != "")).withColumn(
        "n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
        .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return keep_uncontaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in mixed order, sources weighted by the root of their size."""
    return interleave(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from the documents below ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
