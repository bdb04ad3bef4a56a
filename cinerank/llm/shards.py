"""Dealing rows to training shards by a consistent-hash ring with bounded loads.

Every shard owns many points of a ring, and a row belongs to the first point
clockwise from its key's hash.  A shard takes rows up to its capacity; the rest
continue clockwise to the next shard with room.  So no shard can exceed its
capacity, rows with equal keys stay together unless their shard is full, and
another shard moves few rows: those next to its points, and those that
overflow differently.

The ring is cut into cells, and only the number of rows in each cell is needed
to settle which rows overflow to where: a table whose size depends on the
number of shards, not on the data.  Each row then finds its shard by its rank
within its cell, counted in groups of bounded size even if one key holds a
third of all rows.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinerank.llm.work import documents, stored

SHARDS, VIRTUAL_NODES = 16, 256
#: Rows ranked at a time: at least this many, and as many as keep a large
#: table's number of groups around ``GROUPS``.
GROUP_ROWS, GROUPS = 2_000, 1_000_000


def cell_bits(shards: int, virtual_nodes: int) -> int:
    """The ring has about 16 cells to a point, 2**48 at most."""
    return min((16 * shards * virtual_nodes - 1).bit_length(), 48)


def places(loads: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
           slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """``(cell, begin, end, shard, slot)``: the rows of a cell with the ranks from
    ``begin`` up to ``end`` go to ``shard``, the first of them into ``slot``.

    A shard's capacity is ``1 + slack`` times the mean.  Without slack the
    capacities add up to the rows, so that shards differ by one row at most.
    """
    bits = cell_bits(shards, virtual_nodes)
    points = sorted((xxh64_intdigest(f"{shard}/{v}"), shard) for shard in range(shards) for v in range(virtual_nodes))
    cells, owners = [p >> (64 - bits) for p, _ in points], [shard for _, shard in points]
    total = sum(loads.values())
    if slack:
        room = [ceil((1 + slack) * total / shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    placed = []

    def put(cell: int, begin: int, end: int, shard: int) -> int:
        stop = min(end, begin + room[shard] - used[shard])
        if stop > begin:
            placed.append((cell, begin, stop, shard, used[shard]))
            used[shard] += stop - begin
        return stop

    onward = [(i + 1) % len(points) for i in range(len(points))]

    def with_room(point: int) -> int:
        """The first point from ``point`` on whose shard isn't full."""
        full = []
        while used[owners[point]] == room[owners[point]]:
            full.append(point)
            point = onward[point]
        for p in full:
            onward[p] = point
        return point

    overflow = []
    for cell, rows in sorted(loads.items()):
        point = bisect_left(cells, cell) % len(points)
        left = put(cell, 0, rows, owners[point])
        if left < rows:
            overflow.append((point, cell, left, rows))
    for point, cell, left, rows in overflow:
        while left < rows:
            point = with_room(point)
            left = put(cell, left, rows, owners[point])
    return placed


def sharded(rows: DataFrame, key: Column, row_id: str, shards: int = SHARDS,
            virtual_nodes: int = VIRTUAL_NODES, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard
    (from 0, without gaps).

    Rows with equal values of ``key``, nulls included, share a place on the
    ring.  ``row_id`` names a column that orders them; repeated rows get a slot
    each.  ``rows`` is read three times and must give the same rows each time.
    Input columns ``shard`` and ``slot`` are replaced.  An empty table stays empty.
    """
    spark = rows.sparkSession
    bits = cell_bits(shards, virtual_nodes)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    hashed = rows.select(F.struct(*[rows[c] for c in kept]).alias("_row"), F.xxhash64(key).alias("_key"),
                         F.xxhash64(rows[row_id]).alias("_order"))
    hashed = hashed.withColumn("_cell", F.shiftrightunsigned("_key", 64 - bits))
    loads = {r._cell: r.n for r in hashed.groupBy("_cell").agg(F.count("*").alias("n")).collect()}  # 2**bits rows at most
    group = max(GROUP_ROWS, sum(loads.values()) // GROUPS)
    crowded = spark.createDataFrame([(c, -(-n // group)) for c, n in loads.items() if n > group], "_cell long, _parts long")
    ranges = spark.createDataFrame(places(loads, shards, virtual_nodes, slack),
                                   "_cell long, _from long, _to long, shard int, _slot long")

    # Both tables have at most a few rows for each cell of the ring.
    hashed = hashed.join(F.broadcast(crowded), "_cell", "left").withColumn(
        "_part", F.pmod("_order", F.coalesce("_parts", F.lit(1))))
    sizes = hashed.groupBy("_cell", "_part").agg(F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("_cell").orderBy("_part")) - F.col("_n")
    begins = sizes.select("_cell", "_part", earlier.alias("_begin"))
    within = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("_key", f"_row.{row_id}"))
    ranked = hashed.withColumn("_within", within).join(begins, ["_cell", "_part"]).withColumn(
        "_rank", F.col("_begin") + F.col("_within") - 1)
    at = ranked.join(F.broadcast(ranges), "_cell").where("_from <= _rank and _rank < _to")
    return at.select("_row.*", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document.  Shards hold equal numbers of
    documents (one apart at most), and copies of a text lie together."""
    docs = documents(spark, folder)
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = stored(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text")), "document-sizes")
    return sharded(rows, rows["_text"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
