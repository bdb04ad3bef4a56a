"""Token counts of texts under a byte-pair vocabulary, without encoding them.

Byte-pair encoding starts from one symbol per byte and repeatedly joins the
adjacent pair that ranks first in the vocabulary's merge list.  Each join takes
one symbol away, so a word's token count is its number of bytes minus its
number of joins, and no token ids are looked up or stored.

The vocabulary file is a ``tokenizers`` JSON file whose words are found by a
pattern, written as bytes and closed by a word-end suffix.  Other layouts are
refused rather than counted wrongly.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.work import documents

#: Words whose counts a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 600_000, 64


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable Latin-1, else the next free one from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class TokenCounter(dict):
    """Token counts by word; a word's count is worked out when first asked."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec = json.loads(vocabulary)
        model = spec["model"]
        kinds = [p["type"] for p in spec["pre_tokenizer"]["pretokenizers"]]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if (model["type"], kinds, steps) != ("BPE", ["Split", "ByteLevel"], ["NFC", "Replace", "Lowercase"]):
            raise ValueError("the vocabulary file has a layout that is not supported")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.end = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.characters = _byte_characters()

    def __missing__(self, word: str) -> int:
        count = self.merged(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged(self, word: str) -> int:
        """Symbols left of ``word`` when no ranked pair remains."""
        symbols = [self.characters[b] for b in word.encode()]
        symbols[-1] += self.end
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        heap = [(rank, i, symbols[i], symbols[i + 1]) for i in range(size - 1)
                if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        left = size
        while heap:
            _, i, first, second = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != first or j >= size or symbols[j] != second:
                continue  # one of the two has been joined since
            symbols[i], symbols[j] = first + second, ""
            left -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, symbols[i], symbols[k]))
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (rank, h, symbols[h], symbols[i]))
        return left

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token's string counts as one."""
        if not text:
            return 0
        extra = 0
        parts = [text]
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            extra = len(parts) - 1
        return extra + sum(
            sum(map(self.__getitem__, self.words(self.normal(part)))) for part in parts)

    @staticmethod
    def normal(text: str) -> str:
        if text.isascii():
            return text.lower()
        # Each character is lowered by itself, so a final sigma stays medial.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """One counter per worker and vocabulary, kept between tasks."""
    return TokenCounter(vocabulary)


def token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every document.

    ``vocabulary_file`` is read where the job starts; the workers receive its
    content.  Begin, end and padding tokens are not counted and nothing is
    truncated.  A null text counts as empty; other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary.value).count
        for batch in batches:
            tokens = pa.array([count(t.as_py()) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), tokens],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Token count of every document and whether it exceeds a context of
    ``limit`` tokens.  The default vocabulary is the word vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(documents(spark, folder), path).withColumn(
        "over_limit", F.col("n_tokens") > limit)
