"""Reordering texts for fill-in-the-middle training.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end, so that a model learns to fill a gap from both sides.

Where the cuts fall is worked out on the texts' bytes, eight at a time: a
batch's UTF-8 is viewed as 64-bit words, arithmetic marks the bytes that end a
line, and the running number of marks finds the word, then the byte, of any
line end.  Only the lengths of the parts leave the Python worker; the texts are
put together by Spark's own functions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cinerank.llm.work import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text looked at together, unless one text is longer.
PIECE = 1 << 24

_ONES = np.uint64(0x0101010101010101)
_LOW = _ONES * np.uint64(0x7F)
_HIGH = _ONES * np.uint64(0x80)


class Marks:
    """Marked bytes of a buffer, as the high bits of its 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie before each byte position."""
        word, bits = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        below = (np.uint64(1) << bits) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The byte position of each mark, given how many come before it."""
        word = np.searchsorted(self.before, number, "right") - 1
        bits, skip = self.words[word], number - self.before[word]
        for k in range(7):
            bits = np.where(skip > k, bits & (bits - np.uint64(1)), bits)
        return word * 8 + (np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1)) >> 3)


def line_ends(words: np.ndarray) -> Marks:
    """Marks every byte that is a line feed."""
    other = words ^ _ONES * np.uint64(10)
    return Marks(~((other & _LOW) + _LOW | other | _LOW))


def characters(words: np.ndarray) -> Marks:
    """Marks the first byte of every character."""
    return Marks(~(words & ~(words << np.uint64(1))) & _HIGH)


def cut(data: np.ndarray, offsets: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of each text, and the characters of its prefix and of its middle.

    ``data`` are the texts' bytes, text i from ``offsets[i]`` to
    ``offsets[i + 1]``.  The draws ``one`` and ``two``, reduced to the number of
    lines, say after how many lines the cuts come.
    """
    words = np.zeros(len(data) // 8 + 1, np.uint64)
    words.view(np.uint8)[:len(data)] = data
    ends, chars = line_ends(words), characters(words)
    start, stop = offsets[:-1], offsets[1:]
    first = ends.rank(start)
    closed = ends.rank(stop) - first
    filled = np.flatnonzero(stop > start)
    lines = closed.copy()
    lines[filled] += data[stop[filled] - 1] != 10

    def after(count: np.ndarray) -> np.ndarray:
        at = np.where(count == 0, start, stop)
        inside = np.flatnonzero((count > 0) & (count <= closed))
        at[inside] = ends.select(first[inside] + count[inside] - 1) + 1
        return at

    one, two = one % (lines + 1), two % (lines + 1)
    here, there = after(np.minimum(one, two)), after(np.maximum(one, two))
    return lines, chars.rank(here) - chars.rank(start), chars.rank(there) - chars.rank(here)


@F.arrow_udf(StructType().add("lines", LongType()).add("prefix", LongType()).add("middle", LongType()))
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    text = text.cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    draws = [d.to_numpy(zero_copy_only=False) for d in (one, two)]
    found, begin = [], 0
    while begin < len(text):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + PIECE, "right")) - 1)
        part = offsets[begin:end + 1]
        found.append(cut(data[part[0]:part[-1]], part - part[0], *[d[begin:end] for d in draws]))
        begin = end
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["lines", "prefix", "middle"])


def fill_in_middle(docs: DataFrame, seed: str = "7", rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with the columns ``fim_text``, ``fim_form``, ``n_lines``,
    ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are reordered, ``suffix_first`` percent of
    these with the suffix in front (form ``spm``, else ``psm``).  The others,
    empty ones and those that hold a marker stay as they are (``plain``, with null
    lengths).  All draws depend only on ``seed`` and ``doc_id``, so repeated rows
    are cut alike; a null id draws like an empty one.  A null text counts as
    empty.  Input columns with the names of the new ones are replaced.
    """
    new = ["fim_text", "fim_form", "n_lines", "prefix_chars", "middle_chars"]
    kept = [c for c in docs.columns if c not in new]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    drawn = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("_row"), F.coalesce(docs["text"].cast("string"), F.lit("")).alias("_text"),
        F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)),
                    lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("long")).alias("_draws"))
    draw = [F.col("_draws")[i] for i in range(4)]
    parts = drawn.withColumn("_cut", _cuts("_text", draw[0], draw[1]))
    plain = (F.col("_text") == "") | F.col("_text").rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (draw[2] % 100 >= rate)
    text, before, within = F.col("_text"), F.col("_cut.prefix"), F.col("_cut.middle")
    prefix = F.substring(text, F.lit(1), before.cast("int"))
    middle = F.substring(text, (before + 1).cast("int"), within.cast("int"))
    suffix = F.substring(text, (before + within + 1).cast("int"), F.length(text))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    return parts.withColumn("_form", form).select(
        "_row.*",
        F.when(F.col("_form") == "plain", text)
        .when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("fim_text"),
        F.col("_form").alias("fim_form"), F.col("_cut.lines").alias("n_lines"),
        F.when(F.col("_form") != "plain", before).alias("prefix_chars"),
        F.when(F.col("_form") != "plain", within).alias("middle_chars"))


def restored(text: Column, form: Column) -> Column:
    """The original of a reordered text."""
    def between(marker: str, following: str) -> Column:
        return F.substring_index(F.substring_index(text, following, 1), marker, -1)

    middle = F.substring_index(text, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(text))


def reordered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the result and of the text
    put together again from it."""
    docs = fill_in_middle(documents(spark, folder).select("doc_id", "text"))
    return docs.select(
        F.col("doc_id").cast("long"), F.col("n_lines").alias("n"), F.col("fim_form").alias("form"),
        "prefix_chars", "middle_chars", F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim_text"), F.col("fim_form")), 256).alias("restored_sha256"))
