"""Shards against the ring walked row by row, with made-up keys."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinerank.llm import shards


def spread(loads, count, **options):
    """Shard of every (cell, rank)."""
    return {(cell, rank): shard for cell, begin, end, shard, _ in shards.places(loads, count, **options)
            for rank in range(begin, end)}


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_no_shard_exceeds_its_capacity_and_few_rows_move(slack):
    draw = random.Random(1)
    bits = min(shards.cell_bits(n, 64) for n in (16, 17))
    loads = Counter(draw.getrandbits(bits) for _ in range(20_000))
    old = spread(loads, 16, virtual_nodes=64, slack=slack)
    sizes = Counter(old.values())
    assert sum(sizes.values()) == 20_000 and max(sizes.values()) <= 1250 * (1 + slack)
    if not slack:
        assert set(sizes.values()) == {1250}
    assert shards.cell_bits(17, 64) == bits + 1
    finer = {2 * cell: n for cell, n in loads.items()}
    new = spread(finer, 17, virtual_nodes=64, slack=slack)
    moved = sum(shard != new[2 * cell, rank] for (cell, rank), shard in old.items())
    assert moved < 0.25 * 20_000  # dealing by the remainder would move 94 %


@pytest.mark.parametrize("group", [3, 2000])
def test_every_row_has_a_slot_of_its_own(spark, monkeypatch, group):
    """A key with a third of all rows, null keys and ids, repeated rows, and a column named like a new one."""
    monkeypatch.setattr(shards, "GROUP_ROWS", group)
    rows = [(i, "hot" if i % 3 == 0 else f"k{i // 4}" if i % 7 else None, "old") for i in range(400)] + [(5, "k1", "old")] * 3
    rows.append((None, "k2", "old"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    out = shards.sharded(docs, F.col("text"), "doc_id", shards=5).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in out) == sorted((i or -1, t or "") for i, t, _ in rows)
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {80, 81}
    together = defaultdict(set)
    for r in out:
        together[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in together.values()) <= 2 * 5  # only where a shard is full
    assert shards.sharded(docs.limit(0), F.col("text"), "doc_id").count() == 0
