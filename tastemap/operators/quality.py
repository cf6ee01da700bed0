"""Daily data-quality report on the page log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.columns import is_present


def _flag(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def validate_weblog(weblog: DataFrame) -> DataFrame:
    """One row per shard day: volumes, rows usable per rating job, missing keys, replays, late rows.

    Row counts combine map-side into one row per day, so that part shuffles
    almost nothing.  Only the replay count needs distinct events: it
    shuffles the narrow ``(day, event_id)`` pairs, deduplicated map-side
    first, and the two per-day tables are joined at the end.
    """
    product = F.col("page_type") == F.lit("gop")
    flags = {
        "n_view_rows": product & (F.col("action") == F.lit("pageload")) & is_present("uid") & is_present("gid"),
        "n_coview_rows": product & is_present("gid") & is_present("session_id"),
        "n_missing_uid": ~is_present("uid"),
        "n_missing_gid": ~is_present("gid"),
        "n_missing_session": ~is_present("session_id"),
        "n_late": F.to_date(F.col("ts")) < F.col("day"),
    }
    per_day = weblog.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(_flag(cond)).cast("long").alias(name) for name, cond in flags.items()],
    )
    events = weblog.select("day", "event_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("_events"))
    return per_day.join(events, "day").select(
        "day",
        "n_rows",
        "n_view_rows",
        "n_coview_rows",
        "n_missing_uid",
        "n_missing_gid",
        "n_missing_session",
        (F.col("n_rows") - F.col("_events")).alias("n_replayed"),
        "n_late",
    )


# Reference SQL (DuckDB).
VALIDATE_WEBLOG_SQL = """
SELECT day,
  count(*) AS n_rows,
  count(*) FILTER (WHERE action = 'pageload' AND page_type = 'gop'
                   AND uid IS NOT NULL AND uid <> '' AND gid IS NOT NULL AND gid <> '') AS n_view_rows,
  count(*) FILTER (WHERE page_type = 'gop' AND gid IS NOT NULL AND gid <> ''
                   AND session_id IS NOT NULL AND session_id <> '') AS n_coview_rows,
  count(*) FILTER (WHERE uid IS NULL OR uid = '') AS n_missing_uid,
  count(*) FILTER (WHERE gid IS NULL OR gid = '') AS n_missing_gid,
  count(*) FILTER (WHERE session_id IS NULL OR session_id = '') AS n_missing_session,
  count(*) - count(DISTINCT event_id) AS n_replayed,
  count(*) FILTER (WHERE CAST(ts AS DATE) < day) AS n_late
FROM weblog
GROUP BY day
"""
