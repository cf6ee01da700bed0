"""Declared schemas of the raw inputs and their readers.

Inputs are never schema-inferred: every reader passes a declared schema, so a
changed upstream file fails loudly instead of silently retyping a column, and
Parquet scans read only the columns a plan uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Page events, one row per logged event; a replayed event repeats the whole row.
WEBLOG_SCHEMA = (
    "event_id long, day date, ts timestamp_ntz, uid string, gid string, session_id string, "
    "action string, page_type string, url string, referrer string, user_agent string"
)

# Order lines; a replayed line repeats the whole row.
ORDER_LINES_SCHEMA = (
    "line_id long, order_id long, day date, ts timestamp_ntz, uid string, gid string, "
    "qty double, unit_price double"
)

# Text lines of exported rating CSV shards.
RATING_LINES_SCHEMA = "shard string, line_no long, line string"

# One side of a saved factor model.
FACTORS_SCHEMA = "id long, features array<float>"

# Keys of a saved model's ids.
USER_KEYS_SCHEMA = "id long, uid string"
ITEM_KEYS_SCHEMA = "id long, gid string"

SCHEMAS = {
    "weblog": WEBLOG_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "user_factors": FACTORS_SCHEMA,
    "item_factors": FACTORS_SCHEMA,
    "user_keys": USER_KEYS_SCHEMA,
    "item_keys": ITEM_KEYS_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def scan_date_range(df: DataFrame, begin: str | dt.date, end: str | dt.date, day_col: str = "day") -> DataFrame:
    """Rows whose shard day lies in ``[begin, end]``, inclusive at both ends.

    Only the shard column is consulted, never the event time: a late row
    belongs to the day it was delivered.  On day-partitioned storage the
    predicate becomes a partition filter; on flat files it is pushed to the
    Parquet reader and skips row groups.
    """
    day = F.col(day_col)
    return df.where((day >= _as_date(begin)) & (day <= _as_date(end)))
