"""Streaming jobs: keep counts, ratings, loads and recommendations current as files land.

Sources are folders where new files land (page-log, order-line or factor
Parquet files, or rating CSV shards).  Each job is a Structured Streaming
query with a checkpoint folder, so a restart resumes where it stopped: the
file source's log makes each file count once, and the changelog sink
rewrites a replayed micro-batch in place.

No watermark is set: rows of any earlier day may still arrive and must
count, so aggregation state holds every key.  On a cluster, call
``use_rocksdb_state_store`` first so that state lives on local disk rather
than in executor memory.

Counts are kept by the stream; the doubly damped view ratings and the co-view
pairs are derived from the current counts on read, which is how a product
that climbs out of the 3..50 band drops out of its session's pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemap.functions.columns import log_damping
from tastemap.operators import coview, ratings, scoring
from tastemap.sources import rating_lines, sinks
from tastemap.sources.tables import FACTORS_SCHEMA, ORDER_LINES_SCHEMA, WEBLOG_SCHEMA
from tastemap.streaming.changelog import changelog_writer, latest_rows, read_changelog

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of executor memory.

    A session setting, read when a query first starts and then fixed in its
    checkpoint; call it before starting the streams.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


DAILY_COUNTS_SCHEMA = "day date, uid string, gid string, n_views long"
SESSION_COUNTS_SCHEMA = "gid string, session_id string, n_views long"
ORDER_COUNTS_SCHEMA = "uid string, gid string, n_lines long"
LOADED_SCHEMA = "shard string, line_no long, user_id long, item_id long, rating double"
QUARANTINE_SCHEMA = "shard string, line_no long, line string"
RECS_SCHEMA = "user_id long, item_id long, rank int, score double"


def _start(df: DataFrame, checkpoint: str, sink, available_now: bool, mode: str = "update") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _parquet_stream(spark: SparkSession, landing: str, schema: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landing)


# ---- page log ----------------------------------------------------------------------------------

def start_daily_view_counts(
    spark: SparkSession, landing: str, checkpoint: str, table: str, available_now: bool = True, max_files: int = 16
) -> StreamingQuery:
    """Keep ``(day, uid, gid, n_views)`` of product page loads current as page-log files land."""
    log = _parquet_stream(spark, landing, WEBLOG_SCHEMA, max_files)
    views = ratings.filter_valid_keys(ratings.filter_product_views(log.select("day", "uid", "gid", "action", "page_type")))
    counts = views.groupBy("day", "uid", "gid").agg(F.count(F.lit(1)).alias("n_views"))
    return _start(counts, checkpoint, changelog_writer(table), available_now)


def current_daily_view_scores(spark: SparkSession, table: str) -> DataFrame:
    """``(day, uid, gid, score)`` from the current daily counts."""
    counts = latest_rows(spark, table, DAILY_COUNTS_SCHEMA, ["day", "uid", "gid"])
    return counts.select("day", "uid", "gid", log_damping("n_views").alias("score"))


def current_view_ratings(spark: SparkSession, table: str) -> DataFrame:
    """``(uid, gid, rating)`` derived from the current daily counts."""
    return ratings.ratings_from_daily_scores(current_daily_view_scores(spark, table))


def start_session_item_counts(
    spark: SparkSession, landing: str, checkpoint: str, table: str, available_now: bool = True, max_files: int = 16
) -> StreamingQuery:
    """Keep ``(gid, session_id, n_views)`` of product page events current."""
    log = _parquet_stream(spark, landing, WEBLOG_SCHEMA, max_files)
    return _start(coview.session_item_counts(log), checkpoint, changelog_writer(table), available_now)


def current_session_item_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, SESSION_COUNTS_SCHEMA, ["gid", "session_id"])


def current_coview_ratings(spark: SparkSession, table: str) -> DataFrame:
    """Co-view ratings of the current (product, session) counts, band and support applied."""
    banded = coview.filter_view_band(current_session_item_counts(spark, table))
    return coview.filter_min_support(coview.coview_support(coview.coview_pairs(banded)))


# ---- order lines -------------------------------------------------------------------------------

def start_order_line_counts(
    spark: SparkSession, landing: str, checkpoint: str, table: str, available_now: bool = True, max_files: int = 16
) -> StreamingQuery:
    """Keep ``(uid, gid, n_lines)``, the order lines with a quantity, current."""
    lines = _parquet_stream(spark, landing, ORDER_LINES_SCHEMA, max_files)
    valid = ratings.filter_valid_keys(lines.select("uid", "gid", "qty"))
    counts = valid.groupBy("uid", "gid").agg(F.count("qty").alias("n_lines"))
    return _start(counts, checkpoint, changelog_writer(table), available_now)


def current_order_ratings(spark: SparkSession, table: str) -> DataFrame:
    counts = latest_rows(spark, table, ORDER_COUNTS_SCHEMA, ["uid", "gid"])
    return counts.select("uid", "gid", log_damping("n_lines").alias("rating"))


# ---- rating shards -----------------------------------------------------------------------------

def start_rating_shard_ingest(
    spark: SparkSession, landing: str, checkpoint: str, out: str, available_now: bool = True, max_files: int = 8
) -> StreamingQuery:
    """Load each rating CSV shard landing below ``landing`` exactly once; bad lines to quarantine.

    Each micro-batch holds whole files, so line numbers are computed per file
    inside the batch.
    """
    text = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        .option("recursiveFileLookup", "true")
        .text(landing)
    )
    raw = sinks.with_file_columns(text)

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = sinks.number_lines(batch, landing).persist()
        rating_lines.read_ratings(lines).write.mode("overwrite").parquet(f"{out}/loaded/batch_id={batch_id}")
        rating_lines.quarantine_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        lines.unpersist()

    return _start(raw, checkpoint, load, available_now, mode="append")


def loaded_ratings(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/loaded", LOADED_SCHEMA).drop("batch_id")


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_changelog(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


# ---- recommendations ---------------------------------------------------------------------------

def start_recommendations(
    spark: SparkSession,
    landing: str,
    item_factors: DataFrame,
    checkpoint: str,
    out: str,
    k: int = 10,
    available_now: bool = True,
    max_files: int = 8,
    broadcast_limit_bytes: int = scoring.BROADCAST_LIMIT_BYTES,
) -> StreamingQuery:
    """Recompute the top-k list of every user whose vector lands, against fixed item factors.

    If a user lands several times in one micro-batch, the newest file counts.

    The item side is measured once; within the broadcast limit it is
    broadcast once for the life of the stream, otherwise each micro-batch
    broadcasts one shard of it after the other.
    """
    users = _parquet_stream(spark, landing, FACTORS_SCHEMA, max_files).select(
        "*", F.col("_metadata.file_modification_time").alias("_landed"), F.col("_metadata.file_path").alias("_file")
    )
    shared = scoring.broadcast_candidates(item_factors, limit_bytes=broadcast_limit_bytes)

    def score(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("id").agg(F.max_by("features", F.struct("_landed", "_file")).alias("features")).persist()
        if shared is not None:
            recs = scoring.top_k_against_broadcast(arrived, shared, k)
        else:
            recs = scoring.top_k(arrived, item_factors, k, broadcast_limit_bytes=broadcast_limit_bytes)
        recs = recs.select(F.col("qid").alias("user_id"), F.col("cid").alias("item_id"), "rank", "score")
        recs.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        arrived.unpersist()

    return _start(users, checkpoint, score, available_now, mode="append")


def current_recommendations(spark: SparkSession, out: str) -> DataFrame:
    """Each user's list from the latest micro-batch that scored the user."""
    log = read_changelog(spark, out, RECS_SCHEMA)
    newest = log.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["user_id", "batch_id"]).select("user_id", "item_id", "rank", "score")
