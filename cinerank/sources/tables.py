"""Declared schemas of the seven rental tables and a checked loader.

Every job reads its inputs through :class:`RentalTables`, which reads each
Parquet table with its declared schema (so a file with an extra or reordered
column still loads the same way) after checking that the columns a job needs
exist with a compatible type.  Only the columns a job selects reach the scan:
Catalyst prunes the rest and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "rental": T.StructType([
        T.StructField("rental_id", _ID),
        T.StructField("customer_id", _ID),
        T.StructField("inventory_id", _ID),
        T.StructField("rental_date", _TS),
        T.StructField("return_date", _TS),
        T.StructField("last_update", _TS),
    ]),
    "inventory": T.StructType([
        T.StructField("inventory_id", _ID),
        T.StructField("film_id", _ID),
        T.StructField("store_id", _ID),
        T.StructField("last_update", _TS),
    ]),
    "film": T.StructType([
        T.StructField("film_id", _ID),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rental_duration", T.IntegerType()),
        T.StructField("rental_rate", T.DecimalType(4, 2)),
        T.StructField("length", T.IntegerType()),
        T.StructField("rating", T.StringType()),
        T.StructField("special_features", T.ArrayType(T.StringType())),
        T.StructField("last_update", _TS),
    ]),
    "film_category": T.StructType([
        T.StructField("film_id", _ID),
        T.StructField("category_id", _ID),
        T.StructField("last_update", _TS),
    ]),
    "category": T.StructType([
        T.StructField("category_id", _ID),
        T.StructField("name", T.StringType()),
        T.StructField("last_update", _TS),
    ]),
    "film_actor": T.StructType([
        T.StructField("actor_id", _ID),
        T.StructField("film_id", _ID),
        T.StructField("last_update", _TS),
    ]),
    "actor": T.StructType([
        T.StructField("actor_id", _ID),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("last_update", _TS),
    ]),
}

# Columns each table must carry for the campaign and its building blocks.
REQUIRED: dict[str, tuple[str, ...]] = {
    "rental": ("rental_id", "customer_id", "inventory_id", "rental_date",
               "last_update"),
    "inventory": ("inventory_id", "film_id"),
    "film": ("film_id", "title"),
    "film_category": ("film_id", "category_id"),
    "category": ("category_id", "name"),
    "film_actor": ("film_id", "actor_id"),
    "actor": ("actor_id", "first_name", "last_name"),
}

# Integer widths that widen safely to the declared 64-bit ids.
_WIDENS = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.IntegerType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.TimestampNTZType(): (T.TimestampNTZType(), T.TimestampType()),
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with an unusable type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(actual: T.StructType, name: str,
                  required: tuple[str, ...] | None = None) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` holds the required columns."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    present = {f.name: f.dataType for f in actual.fields}
    for column in required if required is not None else REQUIRED[name]:
        if column not in present:
            raise SchemaMismatch(f"{name} lacks required column {column!r}")
        want, got = declared[column], present[column]
        if got != want and got not in _WIDENS.get(want, ()):
            raise SchemaMismatch(
                f"{name}.{column} is {got.simpleString()}, "
                f"expected {want.simpleString()}")


# Footer checks already passed, keyed by path and the file status seen then,
# so a job reading a table the session checked before skips the footer read.
_CHECKED: dict[tuple, T.StructType] = {}


def _status(spark: SparkSession, path: str) -> tuple:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(p)
    return (path, st.getLen(), st.getModificationTime(), st.isDirectory())


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: tuple[str, ...] | None = None) -> DataFrame:
    """Read one table with its declared schema after checking its columns.

    The check reads only file metadata, once per file version and session.
    A declared column that the file lacks is left out, so a job that uses it
    stops with that column's name instead of working on nulls.
    """
    path = table_path(data_dir, name)
    key = (_status(spark, path), name, required, id(spark))
    if key not in _CHECKED:
        actual = spark.read.parquet(path).schema
        check_columns(actual, name, required)
        _CHECKED[key] = T.StructType([f for f in SCHEMAS[name] if f.name in actual.names])
    return spark.read.schema(_CHECKED[key]).parquet(path)


class RentalTables:
    """The seven source tables of one data folder, each read once per session."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def rental(self) -> DataFrame:
        return self.table("rental")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @cached_property
    def film(self) -> DataFrame:
        return self.table("film")

    @cached_property
    def film_category(self) -> DataFrame:
        return self.table("film_category")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def film_actor(self) -> DataFrame:
        return self.table("film_actor")

    @cached_property
    def actor(self) -> DataFrame:
        return self.table("actor")

    def input_paths(self, names: tuple[str, ...]) -> list[str]:
        return [table_path(self.data_dir, n) for n in names]
