"""Collapse an append-only change log to its current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(log: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Written as a grouped ``max_by`` per column rather than a ranking window:
    it plans as a partial hash aggregate before the shuffle and a final one
    after it, so exact replays and earlier versions collapse map-side and a
    hot key costs no more than any other.  Rows that share key and version
    must be identical (true of a replayed log); then the result does not
    depend on row order, file split or repeats, and merging two halves of the
    log in either order gives the same table as merging it at once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in log.columns if c not in keys and c != version]
    return (log.groupBy(*keys)
            .agg(*[F.max_by(c, version).alias(c) for c in values],
                 F.max(version).alias(version))
            .select(*log.columns))


def current_rentals(rental: DataFrame, with_customer: bool = True) -> DataFrame:
    """The current version of every rental (greatest ``last_update``).

    With ``with_customer`` the rentals whose current version names no
    customer are dropped; the filter runs after the merge, because an earlier
    version's customer does not count.
    """
    current = latest_versions(rental, "rental_id", "last_update")
    if with_customer:
        current = current.where(F.col("customer_id").isNotNull())
    return current
