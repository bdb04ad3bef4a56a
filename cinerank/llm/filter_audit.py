"""What each filter of a set removes, in every order and by its fair share.

Filters overlap: a document that two of them reject is removed by whichever
comes first.  What a coalition of filters removes together depends only on the
coalition, so five filters need 32 removal counts per part of the corpus, and
every order's steps are differences of two of them.

A filter's Shapley value is its removed count averaged over all orders.  It is
the least-squares fit of an additive model to the coalition counts, weighted by
the Shapley kernel and constrained to add up to what all filters remove.  The
normal equations are solved in fractions, so the values are exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.work import documents

COUNTS = ("documents", "good", "toxic")
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def shapley_solution(filters: int) -> list[list[Fraction]]:
    """For each filter, the weight of every coalition's removed count in the
    filter's Shapley value; coalitions are numbered by their bits.

    The right side of the normal equations is linear in the counts, so they are
    solved once with one column per coalition and serve every part.
    """
    everyone = (1 << filters) - 1
    size = filters + 1  # one more unknown for the constraint
    left = [[Fraction(0)] * size for _ in range(size)]
    right = [[Fraction(0)] * (everyone + 1) for _ in range(size)]
    for coalition in range(1, everyone):
        members = [i for i in range(filters) if coalition >> i & 1]
        n = len(members)
        kernel = Fraction(filters - 1, comb(filters, n) * n * (filters - n))
        for i in members:
            right[i][coalition] += kernel
            for j in members:
                left[i][j] += kernel
    for i in range(filters):
        left[i][filters] = left[filters][i] = Fraction(1)
    right[filters][everyone] = Fraction(1)

    rows = [a + b for a, b in zip(left, right)]
    for k in range(size):
        pivot = next(r for r in range(k, size) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(size):
            if r != k and rows[r][k]:
                factor = rows[r][k]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[k])]
    return [row[size:] for row in rows[:filters]]


def interaction_audit(tally: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``tally`` holds counts of documents by the filters they fail: ``part``,
    ``failed`` (bit i is set for the i-th letter of ``filters``), and the counts
    ``documents``, ``good`` and ``toxic``.  Rows may repeat a combination.  The
    result has, for the filter of each step: ``kept`` after it, ``removed``,
    ``redundant`` (failing it, but removed earlier), ``unique_fails`` (failing
    nothing else), ``good_lost``, ``toxic_lost`` and ``shapley``, its removed
    count summed over all orders.  An empty tally gives no rows.
    """
    n = len(filters)
    everyone, orders = (1 << n) - 1, factorial(n)
    whole = [[int(weight * orders) for weight in row] for row in shapley_solution(n)]

    def removals(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(c)) != 0, F.col(count)).otherwise(0))
                         for c in range(everyone + 1)]).alias(count)

    tally = tally.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS])
    parts = tally.groupBy("part").agg(F.sum("documents").alias("all"), *[removals(c) for c in COUNTS])
    values = F.array(*[sum((F.col("documents")[c] * w for c, w in enumerate(row) if w), F.lit(0)) for row in whole])
    steps = (parts.withColumn("values", values)
             .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(filters)])))
             .withColumn("step", F.explode(F.lit(list(range(1, n + 1))))))
    before = sum((F.when(F.instr("filter_order", letter) < F.col("step"), 1 << i).otherwise(0)
                  for i, letter in enumerate(filters)), F.lit(0))
    place = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    steps = steps.withColumn("before", before).withColumn("place", place).withColumn("own", F.expr("shiftleft(1, place)"))
    after = F.col("before") + F.col("own")

    def lost(count: str) -> Column:
        return F.get(count, after) - F.get(count, F.col("before"))

    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - F.get("documents", after)).alias("kept"),
        lost("documents").alias("removed"),
        (F.get("documents", F.col("own")) - lost("documents")).alias("redundant"),
        (F.col("documents")[everyone] - F.get("documents", everyone - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.get("values", F.col("place")).alias("shapley"))


def text_failures(text: Column) -> Column:
    """Bits of the rules that a text fails by itself: under 200 words; under half
    of the words distinct; over 2 % capital letters; any of ``#$%&*|``."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    rules = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))


def failure_tally(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by source and failed rules, for :func:`interaction_audit` with
    the filters ``ABCDE``; E fails a text that a smaller ``doc_id`` has, too.

    Copies are counted per distinct text before their first id is looked for,
    so a text that a third of all documents share is a few rows by then.  A null
    text counts as empty and a null source as the empty name.  Repeated rows
    count each; a row without ``doc_id`` never fails E.  A document with several
    labels is good, or toxic, if one of them says so.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    checked = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("failed"))
    known = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = (checked.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
            .groupBy("doc_id", *kind).agg(F.count("*").alias("n")))
    groups = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    leads = F.min("first.doc_id").over(Window.partitionBy("digest")) == F.col("first.doc_id")
    firsts = F.col("nameless") + F.when(leads, F.col("first.n")).otherwise(0)
    split = groups.withColumn("firsts", firsts).select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", F.col("firsts").alias("documents")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("firsts")).alias("documents")))).alias("_f"))
    return split.select("part", "_f.*", *[(F.col(c) * F.col("_f.documents")).alias(c) for c in ("good", "toxic")])


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact on the documents of each source."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return interaction_audit(failure_tally(documents(spark, folder), labels), "ABCDE")
