"""Quality rules: plain text rules and two perplexity bands per language.

The perplexities come from modified Kneser-Ney models over runs of ``ORDER``
symbols, counted by Spark over every document.  One model reads bytes and knows
how words are spelled.  The other reads words and knows their order, in each
language by itself: a language's most frequent words are symbols of their own, all
others count by their form (capitals, punctuation, digits, length).  So the models
stay small whatever the corpus: there are at most 256 ** ORDER runs of bytes, and
64 ** ORDER runs of words for each language.  They are held as sorted arrays of run
codes with their log-probabilities, which each task searches by bisection.

Text in an unusual form (shouting, symbol noise, words in no order) is hard to
predict and text that repeats itself is too easy, so a document is rejected when a
perplexity per word lies far above or far below what is usual in its language.  The
band is wider for short texts, whose average is less certain.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.work import documents, small_side, stored

ORDER = 3
#: Fewest words, and the largest share of repeated words, of a kept document.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Half the width of a band in standard deviations.
BAND = 4.0
#: Both perplexities per word (log10), by spelling and by word order, and the
#: deviation by which even long texts of one language differ.
PERPLEXITIES = {"log_perplexity": 0.08, "order_perplexity": 0.02}
SYMBOLS = "#*$%&|<>"
#: What :func:`text_rules` counts, in its order.
RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Words of each language that are symbols of their own, and all symbols for words.
FREQUENT_WORDS, WORD_SYMBOLS = 32, 64
#: Distinct words that a task counts before it passes the counts on, and those
#: of one language whose symbols it remembers.
COUNTED_WORDS, HELD_WORDS = 300_000, 60_000
#: Texts scored or counted at a time, in bytes.
PIECE = 1_000_000


class WordSymbols(dict):
    """The symbol of every word of one language, from 1 to ``WORD_SYMBOLS``."""

    def __init__(self, frequent: list[bytes]):
        super().__init__()
        self.frequent = {word: 1 + n for n, word in enumerate(frequent)}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = symbol = self.frequent.get(word) or self.form(word)
        return symbol

    @staticmethod
    def form(word: bytes) -> int:
        """A symbol for first letter, last character, digits and length."""
        last = word[-1:]
        end = 0 if last.isalnum() or last >= b"\x80" else 1 if last in b",;:" else 2 if last in b".!?" else 3
        other = any(c in word for c in b"0123456789") or word.isupper() and len(word) > 3
        return 1 + FREQUENT_WORDS + word[:1].isupper() + 2 * end + 8 * other + 16 * (len(word) > 6)


def _codes(texts: list[bytes], groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the byte runs that end at each byte of ``texts``, and where
    each text starts.  Zero bytes stand before a text.  The codes of a text in group
    g start from ``g * 256 ** ORDER``."""
    pad = bytes(ORDER - 1)
    line = np.frombuffer(b"".join(pad + t for t in texts), np.uint8).astype(np.uint32)
    code = np.zeros(max(len(line) - ORDER + 1, 0), np.uint32)
    for k in range(ORDER):
        code = code * np.uint32(256) + line[k:len(line) - ORDER + 1 + k]
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + ORDER - 1) - sizes - (ORDER - 1)
    keep = np.ones(len(code), bool)
    for k in range(1, ORDER):  # runs that end in the padding of a later text
        at = starts[1:] - k
        keep[at[at >= 0]] = False
    code = code[keep]
    if groups is not None:
        code = code + np.repeat(groups, sizes) * 256 ** ORDER
    return code, np.cumsum(sizes) - sizes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray, pa.RecordBatch]]:
    """Texts (null: empty) and languages of some rows at a time, with the rows."""
    for batch in batches:
        begin, size = 0, 0
        for n, length in enumerate(pc.binary_length(batch.column("text")).to_pylist(), 1):
            size += length or 0
            if size >= PIECE or n == batch.num_rows:
                part = batch.slice(begin, n - begin)
                texts = [t or b"" for t in part.column("text").to_pylist()]
                yield texts, part.column("language").to_numpy(zero_copy_only=False), part
                begin, size = n, 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {}

    def counted() -> pa.RecordBatch:
        rows = [(language, word, n) for language, own in counts.items() for word, n in own.items()]
        columns = list(zip(*rows)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.binary(), pa.int64()))], names=["language", "word", "n"])

    for texts, languages, _ in _pieces(batches):
        for text, language in zip(texts, languages.tolist()):
            counts.setdefault(language, Counter()).update(text.split())
        if sum(map(len, counts.values())) > COUNTED_WORDS:
            yield counted()
            counts = {}
    yield counted()


def frequent_words(texts: DataFrame) -> dict[int, list[bytes]]:
    """The most frequent words of every language (ties: smaller word)."""
    counts = texts.mapInArrow(_count_words, "language long, word binary, n long").groupBy(
        "language", "word").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("language").orderBy(F.col("n").desc(), "word")
    rows = counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= FREQUENT_WORDS).collect()
    found: dict[int, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.language, r.place)):
        found.setdefault(row.language, []).append(bytes(row.word))
    return found


class WordReader:
    """Turns texts into one byte per word, by the symbols of their language."""

    def __init__(self, frequent: dict[int, list[bytes]]):
        self.symbols = {language: WordSymbols(words) for language, words in frequent.items()}

    def read(self, texts: list[bytes], languages: np.ndarray) -> list[bytes]:
        return [bytes(map(self.symbols[language].__getitem__, text.split())) if text.strip() else b""
                for text, language in zip(texts, languages.tolist())]


def _count_runs(frequent: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(frequent.value)
        held = {words: (np.empty(0, np.int64), np.empty(0, np.int64)) for words in (False, True)}
        for texts, languages, _ in _pieces(batches):
            for words, (code, _) in ((False, _codes(texts)), (True, _codes(reader.read(texts, languages), languages))):
                new, n = np.unique(code, return_counts=True)
                keys, counts = held[words]
                keys, place = np.unique(np.concatenate([keys, new.astype(np.int64)]), return_inverse=True)
                held[words] = keys, np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        for words, (keys, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([words] * len(keys), pa.bool_()), pa.array(keys), pa.array(counts)],
                                             names=["words", "run", "n"])
    return run


def _discounts(grams: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n = [float(x or 0) for x in grams.agg(
        *[F.sum(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()]
    if not all(n):
        return [0.5, 0.75, 0.9]  # too few rare runs to estimate them
    share = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def kneser_ney(runs: DataFrame) -> DataFrame:
    """Interpolated model of ``(run, n)``: one row per run of each length,
    ``(length, run, log_prob, log_backoff)``.  The last column weighs the
    shorter history when the run is the history of an unseen one.  Groups of runs
    (see :func:`_codes`) have models of their own."""
    def part(symbols: Column) -> Column:
        return F.col("run") - F.col("run") % 256 ** ORDER + symbols

    grams = {ORDER: runs}
    for k in range(ORDER - 1, 0, -1):
        grams[k] = stored(grams[k + 1].groupBy(part(F.col("run") % 256 ** k).alias("run"))
                          .agg(F.count("*").alias("n")), "run-types")
    lower, out = None, None
    for k in range(1, ORDER + 1):
        one, two, more = _discounts(grams[k])

        def discount(n: Column) -> Column:
            return F.when(n == 1, one).when(n == 2, two).otherwise(more)

        gram = grams[k].withColumn("history", part(F.floor(F.col("run") % 256 ** ORDER / 256)))
        history = gram.groupBy("history").agg(
            F.sum("n").alias("total"), F.sum(discount(F.col("n"))).alias("freed"))
        gram = gram.join(history, "history").withColumn(
            "own", (F.col("n") - discount(F.col("n"))) / F.col("total"))
        weight = F.col("freed") / F.col("total")
        if lower is None:
            gram = gram.withColumn("p", F.col("own") + weight / 256)
        else:
            gram = (gram.withColumn("shorter", part(F.col("run") % 256 ** (k - 1)))
                    .join(lower.select(F.col("run").alias("shorter"), F.col("p").alias("q")), "shorter")
                    .withColumn("p", F.col("own") + weight * F.col("q")))
        lower = stored(gram.select("run", "p"), "run-model")
        probs = lower.select(F.lit(k).alias("length"), "run", F.log10("p").alias("value"),
                             F.lit(False).alias("backoff"))
        weights = history.select(F.lit(k - 1).alias("length"), F.col("history").alias("run"),
                                 F.log10(weight).alias("value"), F.lit(True).alias("backoff"))
        both = probs.unionByName(weights)
        out = both if out is None else out.unionByName(both)
    return out


@dataclass
class RunModel:
    """The model as sorted run codes with their values, by run length."""

    probs: dict[int, tuple[np.ndarray, np.ndarray]]
    weights: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, model: DataFrame, code: type = np.uint32) -> RunModel:
        table = model.toArrow()
        length, run, value, backoff = (table.column(c).to_numpy() for c in
                                       ("length", "run", "value", "backoff"))

        def arrays(k: int, kind: bool):
            keep = (length == k) & (backoff == kind)
            order = np.argsort(run[keep])
            return run[keep][order].astype(code), value[keep][order].astype(np.float32)
        return cls({k: arrays(k, False) for k in range(1, ORDER + 1)},
                   {k: arrays(k, True) for k in range(ORDER)})

    def _find(self, table: tuple[np.ndarray, np.ndarray], codes: np.ndarray):
        keys, values = table
        if not len(keys):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.float32)
        at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
        return keys[at] == codes, values[at]

    def score(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each run given the others."""
        out = np.zeros(len(codes), np.float32)
        open_at = np.arange(len(codes))
        whole = codes.dtype.type(256 ** ORDER)
        group = codes - codes % whole
        for k in range(ORDER, 0, -1):
            inner = codes[open_at] % codes.dtype.type(256 ** k)
            seen, value = self._find(self.probs[k], group[open_at] + inner)
            out[open_at[seen]] += value[seen]
            open_at, inner = open_at[~seen], inner[~seen]
            if not len(open_at):
                return out
            known, weight = self._find(self.weights[k - 1], group[open_at] + inner // codes.dtype.type(256))
            out[open_at] += np.where(known, weight, 0)
        out[open_at] -= np.float32(np.log10(256))
        return out


def text_rules(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words.

    A line counts as repeated when it has a word and equals an earlier line; a
    word when it lies in a run of three words that the text holds more than once.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    chars = len(b"".join(words).decode("utf-8", "replace"))
    symbols = sum(text.count(s.encode()) for s in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    counts = Counter(runs)
    if len(counts) < len(runs):
        covered = -1  # last word counted so far
        for i, run in enumerate(runs):
            if counts[run] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def measures(docs: DataFrame) -> DataFrame:
    """Rule counts and log10 perplexities per word of every document, by
    spelling and by word order."""
    spark = docs.sparkSession
    language = F.when(F.col("lang").isNull(), 0).otherwise(1 + F.crc32(F.col("lang").cast("binary")) % 2**30)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("binary"),
                        language.alias("language"))
    frequent = spark.sparkContext.broadcast(frequent_words(texts))
    runs = stored(texts.mapInArrow(_count_runs(frequent), "words boolean, run long, n long").groupBy("words", "run")
                  .agg(F.sum("n").alias("n")), "runs")
    models = spark.sparkContext.broadcast((
        RunModel.load(kneser_ney(runs.where("not words").select("run", "n"))),
        RunModel.load(kneser_ney(runs.where("words").select("run", "n")), np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(frequent.value)
        for texts, languages, rows in _pieces(batches):
            rules = [text_rules(t) for t in texts]
            count = np.maximum([r[0] for r in rules], 1)
            perplexities = []
            for model, symbols, groups in zip(models.value, (texts, reader.read(texts, languages)), (None, languages)):
                code, starts = _codes(symbols, groups)
                total = np.append(0, np.cumsum(model.score(code), dtype=np.float64))
                ends = starts + np.array([len(t) for t in symbols])
                perplexities.append(pa.array((total[starts] - total[ends]) / count))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("lang"), *[pa.array(x, pa.int64()) for x in zip(*rules)], *perplexities],
                names=["doc_id", "lang", *RULES, *PERPLEXITIES])

    return texts.mapInArrow(run, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in RULES)
                            + "".join(f", {c} double" for c in PERPLEXITIES))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    A language's usual perplexity is the median over its documents that pass
    the plain rules, and their spread is measured on the differences times the
    root of the number of words.  Documents without a language are one group.
    A null or empty text has no words and fails the plain rules.
    """
    found = stored(measures(docs), "measures").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    sound = found.where("not base_failed")
    usual = _by_language(sound, *[F.percentile_approx(c, 0.5, 10_000).alias(f"usual_{c}") for c in PERPLEXITIES])
    quarters = _by_language(_with_language(sound, usual), *[F.percentile_approx(
        (F.col(c) - F.col(f"usual_{c}")) * F.sqrt("n_words"), [0.25, 0.75], 10_000).alias(f"quarters_{c}")
        for c in PERPLEXITIES])
    kept, bounds = ~F.col("base_failed"), []
    for c, least in PERPLEXITIES.items():
        # The quartiles of a normal distribution lie 1.349 deviations apart.
        quarter = F.col(f"quarters_{c}")
        spread = (quarter[1] - quarter[0]) / 1.349 / F.sqrt(F.greatest("n_words", F.lit(1)))
        width = BAND * F.greatest(spread, F.lit(least))
        lower, upper = F.col(f"usual_{c}") - width, F.col(f"usual_{c}") + width
        kept = kept & F.col(c).between(lower, upper)
        bounds += [F.col(c), lower.alias(f"{c}_lower"), upper.alias(f"{c}_upper")]
    return _with_language(_with_language(found, usual), quarters).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(kept, F.lit(False)).alias("kept"), *bounds)


def _by_language(rows: DataFrame, *values: Column) -> DataFrame:
    return stored(rows.groupBy(F.col("lang").alias("_lang")).agg(*values), "languages")


def _with_language(rows: DataFrame, table: DataFrame) -> DataFrame:
    return rows.join(small_side(table), F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, perplexity and verdict of every document."""
    return quality_verdicts(documents(spark, folder))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules; all their columns stay.  Rows
    without a ``doc_id`` stay, too, as no verdict can name them."""
    rejected = stored(quality_verdicts(docs).where("not kept").select(
        F.col("doc_id").alias("_rejected")), "rejected")
    rows = docs.select(F.struct("*").alias("_row"))
    return rows.join(small_side(rejected), F.col("_row.doc_id") == F.col("_rejected"), "left_anti").select("_row.*")
