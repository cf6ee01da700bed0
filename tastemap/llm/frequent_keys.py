"""Join rows with a table of one row per key, however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many keys are broadcast: those with more than this fraction of all counted rows.
FREQUENT_KEYS = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of `rows` with `table`, whose column `count` says how many rows have its key.

    Keys with more than one in FREQUENT_KEYS of all counted rows are broadcast, and there
    cannot be more than FREQUENT_KEYS of those.  Their rows stay where they are; only the others
    are shuffled, so no task gets more than its share.  Both inputs are read twice and should be stored.
    """
    frequent, others = _by_frequency(table, count)
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(F.broadcast(frequent), key).unionByName(rest.join(others, key))


def leave_counted(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """The rows whose key is not in `table`; the frequent keys are broadcast as in `join_counted`."""
    frequent, others = _by_frequency(table, count)
    return rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(others.select(key), key, "left_anti")


def _by_frequency(table: DataFrame, count: str) -> tuple[DataFrame, DataFrame]:
    total = table.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > total / FREQUENT_KEYS
    return table.where(often), table.where(~often)
