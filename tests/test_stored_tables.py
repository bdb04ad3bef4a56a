"""What storing intermediate tables leaves behind."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from cinerank.llm.work import stored
from cinerank.sources.store import WRITE_SETTINGS, StageStore, publish


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {str(f) for folder in folders for f in Path(folder.toString()).rglob("shuffle_*")}


def test_shuffle_files_go_with_the_finished_table(spark, tmp_path):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    settings = {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    before = shuffle_files(spark)
    tables = [publish(rows, str(tmp_path / "table")), stored(rows, "counts"),
              StageStore(spark, str(tmp_path / "stages")).stage("counts", lambda: rows)]
    for _ in range(50):  # files are removed in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.2)
    assert not left
    assert settings == {key: spark.conf.get(key, None) for key in WRITE_SETTINGS}
    assert [t.agg(F.sum("n")).first()[0] for t in tables] == [1000] * 3


def test_stages_are_packed_tightly(spark, tmp_path):
    StageStore(spark, str(tmp_path)).stage("numbers", lambda: spark.range(100))
    files = list((tmp_path / "numbers").glob("*.parquet"))
    assert files and all(".zstd." in f.name for f in files)
