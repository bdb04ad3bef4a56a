"""Near-duplicate documents by SimHash fingerprints and a binary trie join.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles, so small edits flip few bits.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form a component.

The links come from a self-join of a binary trie over the distinct
fingerprints: pairs of trie nodes are followed from the root together, each
step adds the bit in which their branches differ, and a pair is given up once
it differs in too many bits.  To share the work, the trie is cut into cells.
Two fingerprints that differ in at most k bits agree on at least one of any
k + 1 groups of bit positions, so a cell holds the fingerprints that agree on
one such group, and each cell's trie is joined with itself.  A cell that is
still large (a template with many slightly different copies) is cut again by
the same rule over its remaining positions, until every cell is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinerank.llm.components import connected_components
from cinerank.llm.work import documents, stored

SEED = 42
#: Fingerprints a cell may hold before it is cut again.
CELL_LIMIT = 1024
#: Fingerprints joined at a time inside a task.
CHUNK = 40_000
#: Number of set bits of each byte value by bit position, lowest first.
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: lower-cased (A-Z only) words between
    white space, hashed in runs of ``shingle_words``.  A shorter text is one
    run; a text without words, or none at all, has fingerprint zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    line = b" ".join(words)
    begins = [0]
    at = 0
    for word in words:
        at += len(word) + 1
        begins.append(at)
    hashes = np.array([xxh64_intdigest(line[i:j - 1], SEED)
                       for i, j in zip(begins, begins[shingle_words:])], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                             np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)],
                                             names=["doc_id", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` of every document, the fingerprint as a long."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        _fingerprints(shingle_words), "doc_id long, bits long")


def _spanning(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``n`` items under the given links."""
    label = np.arange(n)
    while True:
        a, b = label[left], label[right]
        differ = a != b
        if not differ.any():
            return label
        left, right, a, b = left[differ], right[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (above := label[label]).tolist() != label.tolist():
            label = above


def trie_links(bits: np.ndarray, cells: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct fingerprints in one cell that differ in at most
    ``max_bits`` bits.  ``bits`` (unsigned) is sorted within each cell and equal
    ``cells`` are adjacent.

    A trie node is a range of the sorted fingerprints.  All live node pairs go
    down one bit at a time; a node paired with itself also yields the pair of
    its two children.
    """
    edge = np.flatnonzero(np.diff(cells)) + 1
    lo = np.concatenate([[0], edge])
    hi = np.concatenate([edge, [len(cells)]])
    wide = hi - lo > 1
    a0, a1 = lo[wide].astype(np.int32), hi[wide].astype(np.int32)
    b0, b1, wrong = a0, a1, np.zeros(len(a0), np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(64):
        if not len(a0):
            break
        ones = np.zeros(len(bits) + 1, np.int32)
        np.cumsum((bits >> np.uint64(63 - depth)) & np.uint64(1), out=ones[1:], dtype=np.int32)
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same, more = a0 == b0, wrong + 1
        cross = ~same
        a0, a1, b0, b1, wrong = (np.concatenate(x) for x in (
            (a0, am, a0, am[cross]), (am, a1, am, a1[cross]),
            (b0, bm, bm, b0[cross]), (bm, b1, b1, bm[cross]),
            (wrong, wrong, more, more[cross])))
        live = (wrong <= max_bits) & (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        single = live & (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        close = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
        found.append((i[close], j[close]))
        live &= ~single
        a0, a1, b0, b1, wrong = (x[live] for x in (a0, a1, b0, b1, wrong))
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    return tuple(np.concatenate(x) for x in zip(*found))


def _join_cells(max_bits: int):
    """Links of whole cells; rows come sorted by cell and fingerprint."""
    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        mask, cell, bits, node = columns
        change = (np.diff(mask) != 0) | (np.diff(cell) != 0)
        number = np.concatenate([[0], np.cumsum(change)])
        order = np.lexsort((bits.view(np.uint64), number))
        node, number = node[order], number[order]
        left, right = trie_links(bits.view(np.uint64)[order], number, max_bits)
        label = _spanning(len(node), left, right)
        linked = np.flatnonzero(label != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            if len(held[0]) < CHUNK:
                continue
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            if (cut := len(last) - int(last.sum())):
                yield links([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held and len(held[0]):
            yield links(held)
    return run


def _cut(mask: int, parts: int) -> list[int]:
    """``mask`` widened by each of ``parts`` groups of its remaining bits."""
    free = [k for k in range(64) if not mask >> k & 1]
    size = -(-len(free) // parts)
    groups = [free[i:i + size] for i in range(0, len(free), size)]
    return [mask | sum(1 << k for k in g) for g in groups]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct`` is ``(node, bits)`` with every fingerprint once.  The result
    spans the components; it does not list every pair of a dense group.
    """
    spark = distinct.sparkSession
    masks = [0]
    waiting = distinct.select("node", "bits", F.lit(0).cast("long").alias("mask"))
    ready: list[DataFrame] = []
    while True:
        wider = [(_signed(m), _signed(w)) for m in masks for w in _cut(m, max_bits + 1)]
        masks = sorted({w & (1 << 64) - 1 for _, w in wider})
        table = F.broadcast(spark.createDataFrame(wider, "mask long, wider long"))
        cells = waiting.join(table, "mask").select(
            "node", "bits", F.col("wider").alias("mask"),
            F.col("bits").bitwiseAND(F.col("wider")).alias("cell"))
        large = stored(cells.groupBy("mask", "cell").count()
                       .where(F.col("count") > CELL_LIMIT).select("mask", "cell"), "large-cells")
        if large.isEmpty():
            ready.append(cells)
            break
        ready.append(cells.join(large, ["mask", "cell"], "left_anti").select(cells.columns))
        waiting = stored(cells.join(large, ["mask", "cell"], "left_semi")
                         .select("node", "bits", "mask"), "crowded")
    union = ready[0]
    for more in ready[1:]:
        union = union.unionByName(more)
    return (union.select("mask", "cell", "bits", "node").repartition("mask", "cell")
            .sortWithinPartitions("mask", "cell")
            .mapInArrow(_join_cells(max_bits), "a long, b long"))


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, bits, component_id)`` of every document.

    The component is the smallest ``doc_id`` reachable over links, the
    document's own included.  Equal fingerprints are one node of the join, so
    many copies cost no more than one.  A null text counts as empty, and all
    texts without words share fingerprint zero.  An empty table gives an empty
    result; other columns are ignored.
    """
    marks = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    nodes_only = nodes.where("node is not null")
    found = connected_components(fingerprint_links(nodes_only, max_bits))
    classes = nodes.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return marks.join(classes, "bits").select("doc_id", "bits", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_components(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, less near-duplicates of one with a smaller ``doc_id``."""
    gone = simhash_components(docs).where("component_id < doc_id").select(
        F.col("doc_id").alias("_duplicate"))
    return docs.join(gone, docs["doc_id"] == gone["_duplicate"], "left_anti")
