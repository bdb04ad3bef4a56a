"""Scoring documents with a language model learned from the same corpus.

The model is a weighted backoff automaton over words.  Its states are the word
seen last; an arc leads on by each word that followed it in training, and a
failure arc falls back to the words' overall frequencies.  A text is scored in
one pass from left to right that carries the state and adds up log-probabilities.

The automaton grows with the corpus, so it is never sent out whole.  Documents
are packed into blocks of word numbers; every block asks for the counts of its
own words and word pairs, the counts are added up by key, and each block gets
the answers for exactly the arcs that its documents can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cinerank.llm.work import documents, stored

#: Tokens in a block, and blocks' worth of keys that one task adds up.
BLOCK_TOKENS, BLOCKS_PER_RANGE = 400_000, 6
#: The token that ends every text.  White space is in no word.
END = b"\n"
WORDS, PAIRS = 0, 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def is_held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training: one in seven, by its id."""
    return doc_id is not None and crc32(str(doc_id).encode()) % 7 == 2


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


@dataclass
class Block:
    """Some documents as numbers of their block's distinct words."""

    doc_ids: list[int | None]
    ends: np.ndarray
    tokens: np.ndarray
    words: np.ndarray  # hash of each distinct word

    def train(self) -> np.ndarray:
        """For each token, whether its document is in training."""
        used = np.array([not is_held_out(d) for d in self.doc_ids], bool)
        return np.repeat(used, np.diff(self.ends, prepend=0))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct word pairs in the order of their keys: keys, pairs as
        ``first * number of words + second``, and their training counts."""
        follows = np.ones(len(self.tokens), bool)
        follows[np.append(0, self.ends[:-1])] = False
        at = np.flatnonzero(follows)
        size = len(self.words)
        code = self.tokens[at - 1].astype(np.int64) * size + self.tokens[at]
        order = np.argsort(code)
        code, used = code[order], self.train()[at][order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        counts = np.add.reduceat(used, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)
        code = code[first]
        keys = (self.words[code // size] * _A + self.words[code % size]) * _B
        keys ^= keys >> np.uint64(32)
        order = np.argsort(keys)
        return keys[order], code[order], counts[order]

    def questions(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Keys of the block's words and pairs, sorted, with their counts here."""
        order = np.argsort(self.words)
        yield WORDS, self.words[order], np.bincount(
            self.tokens[self.train()], minlength=len(self.words))[order].astype(np.int64)
        keys, _, counts = self.pairs()
        yield PAIRS, keys, counts


BLOCK = "block long, doc_ids array<long>, ends binary, tokens binary, words binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number: dict[bytes, int] = {END: 0}
    docs: list[int | None] = []
    ends: list[int] = []
    tokens: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        words = np.array([xxh3_64_intdigest(w) for w in number], np.uint64)
        # Ids of blocks only have to differ; the table is written once.
        name = int.from_bytes(np.random.default_rng().bytes(7))
        row = {"block": name, "doc_ids": list(docs), "ends": np.array(ends, np.int64).tobytes(),
               "tokens": _pack(np.concatenate(tokens)), "words": words.tobytes()}
        number.clear()
        number[END] = 0
        for held in (docs, ends, tokens):
            held.clear()
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()),
            ("tokens", pa.binary()), ("words", pa.binary())]))

    for batch in batches:
        for doc, text in zip(*batch.columns):
            words = (text.as_py() or b"").lower().split()
            words.append(END)
            tokens.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
            docs.append(doc.as_py())
            ends.append((ends[-1] if ends else 0) + len(words))
            if ends[-1] >= BLOCK_TOKENS:
                yield block()
    if docs:
        yield block()


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, Block, dict]]:
    for row in batch.to_pylist():
        yield row["block"], Block(row["doc_ids"], np.frombuffer(row["ends"], np.int64),
                                  _unpack(row["tokens"], np.int32), np.frombuffer(row["words"], np.uint64)), row


def _ask(ranges: int):
    schema = pa.schema([("kind", pa.int32()), ("range", pa.int64()), ("block", pa.int64()),
                        ("keys", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, block, _ in _blocks(batch):
                for kind, keys, counts in block.questions():
                    part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                    cuts = np.flatnonzero(np.diff(part)) + 1
                    rows = [{"kind": kind, "range": int(p[0]), "block": name, "keys": k.tobytes(),
                             "counts": _pack(c)} for p, k, c in
                            zip(np.split(part, cuts), np.split(keys, cuts), np.split(counts, cuts)) if len(p)]
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


ANSWER = "kind int, range long, block long, counts binary, sizes array<long>"


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one key range and answer each block.

    The row without a block tells how the tokens are spread over counts: entry
    k is the sum of all counts from 2**k to below 2**(k + 1); the last entry is
    the number of keys with a count.
    """
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
    counts = [_unpack(c.as_py(), np.int64) for c in table.column("counts")]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
    seen = total[total > 0]
    sizes = np.bincount(np.log2(seen).astype(int), seen, minlength=62).astype(np.int64).tolist()
    same = {"kind": table.column("kind")[0].as_py(), "range": table.column("range")[0].as_py()}
    rows = [same | {"block": b.as_py(), "counts": _pack(a), "sizes": None}
            for b, a in zip(table.column("block"), answers)]
    rows.append(same | {"block": None, "counts": None, "sizes": [*sizes, len(seen)]})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("kind", pa.int32()), ("range", pa.int64()), ("block", pa.int64()),
        ("counts", pa.binary()), ("sizes", pa.list_(pa.int64()))]))


@dataclass
class Totals:
    """What the weights need to know of the whole training text."""

    tokens: int
    types: int
    scale: float

    @classmethod
    def of(cls, answers: DataFrame) -> Totals:
        sums = {(r.kind, r.pos): r.n for r in answers.where("block is null").select(
            "kind", F.posexplode("sizes")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect()}
        spread = np.array([sums.get((WORDS, k), 0) for k in range(62)], float)
        return cls(int(spread.sum()), sums.get((WORDS, 62), 0), cls.fit(spread, sums.get((PAIRS, 0), 0)))

    @staticmethod
    def fit(spread: np.ndarray, once: int) -> float:
        """The scale at which the failure weights, taken over all training
        tokens, foresee as many new word pairs as were seen only once."""
        low, high = -10.0, 40.0
        counts = 1.5 * 2.0 ** np.arange(len(spread))
        for _ in range(60):
            middle = (low + high) / 2
            expected = (spread * failure_weight(counts, 2.0 ** middle)).sum()
            low, high = (middle, high) if expected < once else (low, middle)
        return 2.0 ** low


def failure_weight(count: np.ndarray, scale: float) -> np.ndarray:
    """Probability that a word seen ``count`` times is followed by one that the
    model takes from overall frequencies; it is 1 for a word never seen."""
    return 1 / (1 + np.sqrt(count / scale))


class Automaton:
    """The states and arcs that the documents of one block can reach."""

    def __init__(self, block: Block, word_counts: np.ndarray, pair_counts: np.ndarray, totals: Totals):
        self.size = size = len(block.words)
        counts = np.empty(size, np.int64)
        counts[np.argsort(block.words)] = word_counts
        self.known = counts > 0
        share = (counts + 1) / (totals.tokens + totals.types + 1)
        self.root = np.log10(share)
        self.root_weights = self.root.tolist()
        fail = failure_weight(counts, totals.scale)
        self.failure = np.log10(fail).tolist()
        _, code, _ = block.pairs()
        code, seen = code[pair_counts > 0], pair_counts[pair_counts > 0]
        before, after = code // size, code % size
        weight = (1 - fail[before]) * seen / counts[before] + fail[before] * share[after]
        self.arcs = dict(zip(code.tolist(), np.log10(weight).tolist()))

    def score(self, tokens: list[int]) -> float:
        """log10 probability of a text, its end included."""
        arc, failure, root, size = self.arcs.get, self.failure, self.root_weights, self.size
        state = tokens[0]
        total = root[state]
        for token in tokens[1:]:
            weight = arc(state * size + token)
            total += failure[state] + root[token] if weight is None else weight
            state = token
        return total


SCORE = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
         "base_score double, score double")


def _score(totals: Totals):
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                        ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, row in _blocks(batch):
                answers = sorted(row["answers"], key=lambda a: (a["kind"], a["range"]))
                words, pairs = (np.concatenate([np.empty(0, np.int64)] + [
                    _unpack(a["counts"], np.int64) for a in answers if a["kind"] == kind]) for kind in (WORDS, PAIRS))
                model = Automaton(block, words, pairs, totals)
                starts = np.append(0, block.ends[:-1])
                tokens = block.tokens.tolist()
                scores = [model.score(tokens[i:j]) for i, j in zip(starts.tolist(), block.ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(block.doc_ids, pa.int64()), pa.array([is_held_out(d) for d in block.doc_ids]),
                    pa.array(block.ends - starts),
                    pa.array(np.add.reduceat(model.known[block.tokens], starts, dtype=np.int64)),
                    pa.array([totals.tokens] * len(starts), pa.int64()),
                    pa.array(np.add.reduceat(model.root[block.tokens], starts)), pa.array(scores, pa.float64())],
                    schema=schema)
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Log-probabilities (base 10) of every document.

    Tokens are the words between white space, A-Z lower-cased, and one end per
    text.  ``base_score`` uses the words' frequencies alone (add-one) and
    ``score`` the automaton; both are learned from the documents that are not
    ``held_out``.  ``n_known`` counts the tokens seen in training and
    ``train_tokens`` is the size of the training text.  A null text counts as
    empty; a document without an id is in training.
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                    .mapInArrow(_encode, BLOCK), "blocks")
    ranges = blocks.count() // BLOCKS_PER_RANGE + 8
    answers = stored(blocks.mapInArrow(_ask(ranges), "kind int, range long, block long, keys binary, counts binary")
                     .groupBy("kind", "range").applyInArrow(_answer, ANSWER), "answers")
    own = answers.where("block is not null").groupBy("block").agg(
        F.collect_list(F.struct("kind", "range", "counts")).alias("answers"))
    return blocks.join(own, "block").mapInArrow(_score(Totals.of(answers)), SCORE)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(documents(spark, folder))
