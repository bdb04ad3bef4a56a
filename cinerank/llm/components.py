"""Connected components of a link table: union-find inside each task, then
star contraction between tasks.

Each task first replaces its share of the links by a spanning forest, so
what is shuffled grows with the nodes and not with the links.  The remaining
links are contracted by alternating two steps until nothing changes: every
node hands its larger neighbours its smallest neighbour, then every node hands
that to its smaller ones.  Both steps are a grouped minimum (combined before
the shuffle) and a join, so a node with a third of all links is never gathered
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.work import stored

#: Nodes a task holds before it hands on the forest built so far.
FOREST_NODES = 500_000


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links ``(a, b)`` by links from each node to its smallest known
    neighbour by way of other nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    def flush() -> pa.RecordBatch:
        nodes = [x for x in parent if root(x) != x]
        out = pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([parent[x] for x in nodes], pa.int64())],
            names=["a", "b"])
        parent.clear()
        return out

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
        if len(parent) > FOREST_NODES:
            yield flush()
    yield flush()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(node, component)``, the component
    being its smallest node.

    ``links`` has two long columns; their order, repeats and self-links do
    not matter, and links with a null end are ignored.  Nodes without a link
    to another node have no row.
    """
    a, b = links.columns
    edges = (links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
             .where("a <> b").mapInArrow(forest, "a long, b long").distinct())
    edges = stored(edges, "links")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        wide = (both.join(least, "a").where("b > a")
                .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = (wide.join(least, "a").where("b > m")
                .select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = stored(near, "links")
        before, seen = seen, _fingerprint(edges)
        if seen == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
