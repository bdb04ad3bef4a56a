"""Finding benchmark passages in training documents, edited copies included.

A copy is an alignment of equal words less its edits (Smith-Waterman) that
recovers enough of the item.  An alignment with score ``S`` has at least
``S - 1`` pairs of adjacent words in common with the item, because each edit
parts at most one pair more than it costs.  So of an item's pairs a copy lacks a
known number at most, and any larger choice of pairs has some that the copy
holds.  The pairs seen least in the corpus are chosen, as common phrases would
match everywhere, and documents that hold enough of them are aligned.  No copy is
lost by this, whatever was edited and however often other copies occur.

The items are handled in blocks of bounded size that are sent to every task,
so the documents are read in place and never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.work import documents, small_side, stored

#: Word pairs of an item that a document must hold among the chosen ones, and
#: words of test items handled at a time.
SEED_HITS, BLOCK_WORDS = 3, 1_000_000
#: Least share of an item's best alignment score, and least score, of a copy.
LEAST_SHARE, LEAST_SCORE = 0.5, 6
#: ASCII punctuation separates words as white space does.
_SPACES = bytes(32 if chr(b) in string.punctuation else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()


def alignment(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word sequences and the position in
    ``right`` where it ends: one point for an equal word, minus one for a
    different, missing or added word."""
    best, end = 0, 0
    steps = np.arange(len(right) + 1)
    row = np.zeros(len(right) + 1, np.int64)
    for word in left:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(right == word, 1, -1))
        # A run of added words costs its length: carry the best start along.
        row = np.maximum.accumulate(step + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Items:
    """A block of test items, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[bytes, int] = {}
        known = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]) for item, text in items]
        self.names = [item for item, words in known if words]
        self.words = [np.array(words, np.int64) for _, words in known if words]
        sizes = np.array([len(w) for w in self.words], np.int64)
        #: Least score of a copy of each item, and least number of pairs that it shares.
        self.least = np.minimum(np.maximum(np.ceil(LEAST_SHARE * sizes).astype(np.int64), LEAST_SCORE), sizes)
        self.shared = np.maximum(self.least - 1, 1)
        self.single = bool((sizes == 1).any())
        pairs = [self._pairs(w)[1] if len(w) > 1 else self._alone(w) for w in self.words]
        self.codes = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.pairs = [np.searchsorted(self.codes, p) for p in pairs]
        self.choose(np.zeros(len(self.codes), np.int64))

    def _pairs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and code of each pair of adjacent words that items have.

        A block has at most a few ``BLOCK_WORDS`` words, whose square is below 2**63.
        """
        at = np.flatnonzero((words[:-1] >= 0) & (words[1:] >= 0))
        return at, words[at] * (len(self.ids) + 1) + words[at + 1]

    def _alone(self, words: np.ndarray) -> np.ndarray:
        """Codes of single words, for items that have no pair."""
        return words * (len(self.ids) + 1) + len(self.ids)

    def choose(self, seen: np.ndarray) -> None:
        """Choose the pairs of each item that were ``seen`` least: as many as a
        copy can lack, and ``SEED_HITS`` more if it has to share so many."""
        self.hits_needed = np.minimum(self.shared, SEED_HITS)
        owners, chosen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, pairs in enumerate(self.pairs):
            count = len(pairs) - self.shared[k] + self.hits_needed[k]
            chosen.append(pairs[np.argsort(seen[pairs], kind="stable")[:count]])
            owners.append(np.full(count, k))
        pairs, owner = np.concatenate(chosen), np.concatenate(owners)
        order = np.argsort(pairs, kind="stable")
        self.owners = owner[order]
        self.begins = np.searchsorted(pairs[order], np.arange(len(self.codes) + 1))

    def hits(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of a text by number (-1: in no item), and where it holds
        which pair."""
        found = np.array([self.ids.get(w, -1) for w in words_of(text)], np.int64)
        at, code = self._pairs(found)
        if self.single:
            alone = np.flatnonzero(found >= 0)
            at, code = np.append(at, alone), np.append(code, self._alone(found[alone]))
        place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        same = self.codes[place] == code
        return found, at[same], place[same]

    def candidates(self, held: np.ndarray) -> np.ndarray:
        """The items of which a text with the distinct pairs ``held`` may have a copy."""
        counts = self.begins[held + 1] - self.begins[held]
        before = np.cumsum(counts) - counts
        owners = self.owners[np.repeat(self.begins[held] - before, counts) + np.arange(counts.sum())]
        items, hits = np.unique(owners, return_counts=True)
        return items[hits >= self.hits_needed[items]]

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """``(item, score, item words, end)`` of the best copy of each item."""
        found, at, pair = self.hits(text)
        held = np.unique(pair)
        for k in self.candidates(held).tolist():
            own, size, least, shared = self.pairs[k], len(self.words[k]), int(self.least[k]), int(self.shared[k])
            if np.count_nonzero(held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own) < shared:
                continue
            # A copy is at most ``reach`` words long and has ``shared`` pairs within them.
            reach = 2 * size - least
            places = at[np.isin(pair, own)]
            first, last = places[:len(places) - shared + 1], places[shared - 1:]
            close = last - first < reach
            best, end = 0, 0
            spans: list[list[int]] = []
            for low, high in zip((last[close] + 1 - reach).tolist(), (first[close] + reach).tolist()):
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([max(low, 0), high])
            for low, high in spans:
                score, stop = alignment(self.words[k], found[low:high])
                if score > best:
                    best, end = score, low + stop
            if best >= least:
                yield self.names[k], best, size, end


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of at most ``BLOCK_WORDS`` words (or one item)."""
    held, size = [], 0
    for row in items.toLocalIterator():
        n = len(row.text.split())
        if held and size + n > BLOCK_WORDS:
            yield held
            held, size = [], 0
        held.append((row.item_id, row.text))
        size += n
    if held:
        yield held


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, item_words, end_word)``: one row per document
    and test item that it holds a copy of.

    ``score`` is the alignment's number of equal words less its edits and
    ``end_word`` the position in the document where the copy ends.  Items or
    documents without text, and rows without an id, match nothing.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score long, item_words long, end_word long"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null and text is not null")
    found = spark.createDataFrame([], schema)
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null").distinct()
    for block in _blocks(asked):
        held = Items(block)
        if not held.names:
            continue
        sent = spark.sparkContext.broadcast(held)

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(sent.value.codes), np.int64)
            for batch in batches:
                for text in batch.column(0):
                    np.add.at(seen, sent.value.hits(text.as_py())[2], 1)
            pairs = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen[pairs])], names=["pair", "n"])

        seen = np.zeros(len(held.codes), np.int64)
        counts = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n"))
        for pair, n in counts.collect():  # at most as many rows as the block has pairs
            seen[pair] = n
        held.choose(seen)
        rare = spark.sparkContext.broadcast(held)

        def match(batches: Iterator[pa.RecordBatch], rare=rare) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc.as_py(), *m) for doc, text in zip(batch.column(0), batch.column(1))
                        for m in rare.value.matches(text.as_py())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                    names=["doc_id", "item_id", "score", "item_words", "end_word"])

        found = found.unionByName(stored(texts.mapInArrow(match, schema), "copies"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("score", "item_words", "end_word"), "score").alias("m")).select(
        "doc_id", "item_id", "m.*")


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(documents(spark, folder),
                        spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def keep_uncontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item; all their columns stay."""
    gone = stored(contaminated(docs, items).select(F.col("doc_id").alias("_copied")).distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("_row"))
    return rows.join(small_side(gone), F.col("_row.doc_id") == F.col("_copied"), "left_anti").select("_row.*")
