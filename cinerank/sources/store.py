"""Stored result tables: replace-on-write publishing and resumable stages.

A stored table is a Parquet folder.  Spark's file committer writes
``_SUCCESS`` only after every task has committed, so a folder with that
marker is complete; a folder without it is the debris of a stopped run and
is rebuilt.  Writes use ``mode("overwrite")``, so a repeated run replaces
the previous result instead of appending to it.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def input_fingerprint(spark: SparkSession, paths: Iterable[str],
                      params: dict | None = None) -> str:
    """A short hash of the input files (name, size, modification time) and
    the job parameters, so a stored stage is reused only for the same input."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs_and_path(spark, path)
        found, statuses = fs.listFiles(p, True), []  # all levels below
        while found.hasNext():
            statuses.append(found.next())
        for s in sorted(statuses, key=lambda s: s.getPath().toString()):
            digest.update(f"{s.getPath().toString()}|{s.getLen()}|"
                          f"{s.getModificationTime()}\n".encode())
    digest.update(json.dumps(params or {}, sort_keys=True, default=str).encode())
    return digest.hexdigest()[:16]


#: Most rows of narrow columns (a few numbers each) that are sent to every
#: executor; a larger side is joined by a shuffle instead.
BROADCAST_ROWS = 1_000_000
#: How intermediate tables are written.  Their shuffle files go as soon as the table is
#: complete, since nothing reads them again, and scans count by what their compressed files
#: hold, so that no table much larger than the broadcast limit is sent through the driver.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.sources.fileCompressionFactor": "8.0"}


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                **options: str) -> None:
    """Write ``df`` to ``path`` under ``WRITE_SETTINGS`` and with the writer's ``options``; the session's own
    settings come back after."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in WRITE_SETTINGS}
    try:
        for key, value in WRITE_SETTINGS.items():
            conf.set(key, value)
        df.write.mode(mode).options(**options).partitionBy(*partition_by).parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its counted rows are few enough."""
    if (df.count() if rows is None else rows) <= BROADCAST_ROWS:
        return F.broadcast(df)
    return df


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` at ``path``, replacing what was there, and return the
    stored table read back (so later steps start from the file, not from
    the lineage that built it)."""
    write_table(df, path, partition_by or ())
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StageStore:
    """Resumable stages of a multi-step job under one work folder.

    ``stage(name, build)`` returns the stored table ``name`` when an earlier
    run completed it, and otherwise builds, stores and re-reads it.  Reading
    the stored copy cuts the lineage, so a lost executor re-reads a file
    instead of recomputing the whole chain, and a stopped job restarted with
    the same input resumes after its last completed stage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.built: list[str] = []
        self.reused: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = self.path(name)
        if is_complete(self.spark, path):
            self.reused.append(name)
            return self.spark.read.parquet(path)
        df = build()
        write_table(df, path, compression="zstd")  # stages stay on disk
        self.built.append(name)
        return self.spark.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A stored table replaced by whole versions, for upserts on plain Parquet.

    Each state is written to ``root/v=<n>``, and the highest one whose write
    committed counts.  A reader therefore always sees a complete state, and a
    write interrupted half way leaves the previous state in force.  Writing a given
    version number again replaces it, which makes a replayed streaming batch
    (same batch id, same input) idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self) -> int | None:
        return self._newest(lambda v: True)

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={v}")

    def _numbers(self) -> list[int]:
        return sorted(int(name[2:]) for name in list_names(self.spark, self.root) if name.startswith("v="))

    def _newest(self, wanted: Callable[[int], bool]) -> int | None:
        return next((v for v in reversed(self._numbers())
                     if wanted(v) and is_complete(self.spark, f"{self.root}/v={v}")), None)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return [v for v in self._numbers() if is_complete(self.spark, f"{self.root}/v={v}")]

    def read_before(self, version: int) -> DataFrame | None:
        """The latest committed state older than ``version``: the input of
        a batch that writes ``version``, the same on a replay."""
        older = self._newest(lambda v: v < version)
        return None if older is None else self.read(older)

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        path = f"{self.root}/v={version}"
        write_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)


class BucketTable:
    """A stored table cut into buckets by ``key``; an update rewrites only those it touches.

    ``root/rows/v=<n>/bucket=<k>`` holds a bucket as update ``n`` left it.  The small table
    ``root/places`` says, for every update, where each bucket's current rows are; it is written
    last, so an interrupted update changes nothing, and repeating an update number gives the same
    table again.  The first update fixes the number of buckets: choose it so that one
    is a few tasks' work.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, key: str, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self.buckets = buckets
        self.places = VersionedTable(spark, f"{self.root}/places")
        self._written: set[tuple[int, int]] = set()

    def _places(self, before: int | None = None) -> dict[int, int | None]:
        """The version that holds each bucket (None: it is empty)."""
        known = self.places.read() if before is None else self.places.read_before(before)
        return dict.fromkeys(range(self.buckets)) if known is None else {r.bucket: r.version for r in known.collect()}

    def _path(self, version: int, bucket: int) -> str:
        return f"{self.root}/rows/v={version}/bucket={bucket}"

    def _rows(self, places: dict[int, int | None]) -> DataFrame:
        paths = [self._path(v, k) for k, v in places.items() if v is not None]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _touched(self, changes: DataFrame, places: dict) -> dict[int, int | None]:
        found = changes.select(self._bucket(len(places)).alias("bucket")).distinct().collect()
        return {r.bucket: places[r.bucket] for r in found}

    def _bucket(self, n: int):
        return F.pmod(F.xxhash64(self.key), F.lit(n)).cast("int")

    def read(self) -> DataFrame:
        return self._rows(self._places())

    def around(self, changes: DataFrame, before: int) -> DataFrame:
        """The rows, as they were before update ``before``, of all buckets that ``changes`` touch."""
        return self._rows(self._touched(changes, self._places(before)))

    def update(self, changes: DataFrame, merge: Callable[[DataFrame], DataFrame], version: int) -> None:
        """Replace the buckets that ``changes`` touch by ``merge(their rows)``."""
        before = self._places(version)
        touched = self._touched(changes, before)
        after = dict(before)
        if touched:
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
            (merge(self._rows(touched)).select(*columns, self._bucket(len(before)).alias("bucket"))
             .hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.root}/rows/v={version}"))
            filled = set(list_names(self.spark, f"{self.root}/rows/v={version}"))
            after |= {k: version if f"bucket={k}" in filled else None for k in touched}
            self._written |= {(version, k) for k in touched if after[k] == version}
        self.places.commit(self.spark.createDataFrame(list(after.items()), "bucket int, version bigint").coalesce(1),
                           version)
        self._drop_replaced({(v, k) for places in (before, after) for k, v in places.items()})

    def add(self, changes: DataFrame, amounts: list[str], version: int) -> None:
        """Add ``changes`` to the ``amounts`` of rows that agree in all other columns; rows left
        with nothing go."""
        self.update(changes, lambda old: summed(old.unionByName(changes), amounts), version)

    def _drop_replaced(self, needed: set[tuple[int | None, int]]) -> None:
        """Remove buckets that this object wrote and that neither the current nor the last state needs."""
        for version, bucket in self._written - needed:
            fs, path = _fs_and_path(self.spark, self._path(version, bucket))
            fs.delete(path, True)
        self._written &= needed


def summed(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """The sums of ``amounts`` over rows that agree in all other columns, without those where all are zero."""
    return (rows.groupBy(*[c for c in rows.columns if c not in amounts]).agg(*[F.sum(a).alias(a) for a in amounts])
            .where(" OR ".join(f"{a} != 0" for a in amounts)))
