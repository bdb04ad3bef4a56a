"""The project's title case, on names and titles with punctuation."""

import pytest
from pyspark.sql import functions as F

from cinerank.functions.text import plain_text, render, title_case

CASES = [
    ("ACADEMY DINOSAUR", "Academy Dinosaur"),
    ("O'NEIL", "O'Neil"),
    ("DON'T", "Don'T"),
    ("SPIDER-MAN 2ND", "Spider-Man 2nd"),
    ("A_B.C", "A_B.C"),
    ("3RD MAN", "3rd Man"),
    ("  TWO  GAPS ", "  Two  Gaps "),
    ("A\tB", "A\tB"),
    ("A\x7fB", "A\x7fb"),
    ("CAFÉ ÉLAN", "Café Élan"),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_title_case(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(title_case("s").alias("t")).first().t == expected


def test_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES if t is not None], "s string")
    rows = df.select(title_case("s").alias("once"), title_case(title_case("s")).alias("twice"),
                     title_case(F.lower("s")).alias("lower")).collect()
    for r in rows:
        assert r.once == r.twice == r.lower


def test_render_prints_plain_numbers(spark):
    df = spark.createDataFrame([(25.0, -3, None), (16.67, 12, "x")], "p double, n bigint, s string")
    out = [r.t for r in df.select(render("{p}|{n}|{s}", {
        "p": F.col("p"), "n": F.col("n"), "s": F.col("s")}).alias("t")).collect()]
    assert out == ["25|-3|", "16.67|12|x"]
    assert df.select(plain_text(F.lit(None)).alias("x")).first().x == ""
