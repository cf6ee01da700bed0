"""Parsing exported rating CSV lines into typed ratings.

Exported shards begin with the header ``userId,itemId,rating``, and
concatenated exports repeat it mid-file, where a CSV reader with
``header=True`` would turn it into an all-NULL row.  So lines are read as
text, classified, and only then typed:

* header    -- the line equals the header exactly;
* data      -- split on commas: at least three fields, the first two base-10
               integers within 64 bits, the third a finite decimal; later
               fields are ignored;
* malformed -- anything else (too few fields, ``;`` separators, non-numeric
               ids or ratings, NaN, empty lines), set aside for inspection.

Classification is a handful of JVM string expressions per line; no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "userId,itemId,rating"

# An optionally signed run of decimal digits, surrounding blanks tolerated.
INTEGER_FIELD = r"^\s*[+-]?[0-9]+\s*$"
# A plain or scientific decimal: no NaN, no infinity, no hex, no type suffix.
DECIMAL_FIELD = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _field(i: int) -> Column:
    return F.element_at(F.split(F.col("line"), ",", -1), i + 1)


def _typed_fields() -> tuple[Column, Column, Column]:
    user = F.expr("try_cast(trim(element_at(split(line, ',', -1), 1)) AS BIGINT)")
    item = F.expr("try_cast(trim(element_at(split(line, ',', -1), 2)) AS BIGINT)")
    rating = F.expr("try_cast(trim(element_at(split(line, ',', -1), 3)) AS DOUBLE)")
    return user, item, rating


def line_kind() -> Column:
    """``'header'``, ``'data'`` or ``'malformed'`` for the ``line`` column."""
    user, item, rating = _typed_fields()
    n_fields = F.size(F.split(F.col("line"), ",", -1))
    valid = (
        (n_fields >= 3)
        & _field(0).rlike(INTEGER_FIELD)
        & _field(1).rlike(INTEGER_FIELD)
        & _field(2).rlike(DECIMAL_FIELD)
        & user.isNotNull()
        & item.isNotNull()
        & rating.isNotNull()
        & (F.abs(rating) < F.lit(float("inf")))
    )
    return (
        F.when(F.col("line") == F.lit(HEADER), F.lit("header"))
        .when(F.coalesce(valid, F.lit(False)), F.lit("data"))
        .otherwise(F.lit("malformed"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with a ``kind`` column added."""
    return lines.withColumn("kind", line_kind())


def drop_repeated_headers(lines: DataFrame) -> DataFrame:
    """Every line except exact copies of the header, wherever they occur."""
    return lines.where(F.col("line") != F.lit(HEADER))


def typed_data_lines(classified: DataFrame) -> DataFrame:
    """``(shard, line_no, user_id, item_id, rating)`` from lines already carrying ``kind``."""
    user, item, rating = _typed_fields()
    return classified.where(F.col("kind") == F.lit("data")).select(
        "shard",
        "line_no",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
    )


def read_ratings(lines: DataFrame) -> DataFrame:
    """``(shard, line_no, user_id, item_id, rating)`` for every valid data line."""
    return typed_data_lines(classify_lines(lines))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """``(shard, line_no, line)`` of every malformed line."""
    return classify_lines(lines).where(F.col("kind") == F.lit("malformed")).select("shard", "line_no", "line")


def line_kind_counts(lines: DataFrame) -> DataFrame:
    """``(kind, n_lines)``: how many header, data and malformed lines a load saw."""
    return classify_lines(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("n_lines"))


# Reference SQL (DuckDB) for line classification over a view named rating_lines.
_SQL_VALID = r"""
    len(string_split(line, ',')) >= 3
    AND regexp_full_match(string_split(line, ',')[1], '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(string_split(line, ',')[2], '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(string_split(line, ',')[3], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    AND TRY_CAST(trim(string_split(line, ',')[1]) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(string_split(line, ',')[2]) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(string_split(line, ',')[3]) AS DOUBLE) IS NOT NULL
"""

READ_RATINGS_SQL = f"""
SELECT shard, line_no,
       CAST(trim(string_split(line, ',')[1]) AS BIGINT) AS user_id,
       CAST(trim(string_split(line, ',')[2]) AS BIGINT) AS item_id,
       CAST(trim(string_split(line, ',')[3]) AS DOUBLE) AS rating
FROM rating_lines
WHERE line <> 'userId,itemId,rating' AND {_SQL_VALID}
"""

QUARANTINE_SQL = f"""
SELECT shard, line_no, line FROM rating_lines
WHERE line <> 'userId,itemId,rating' AND NOT coalesce({_SQL_VALID}, false)
"""

WITHOUT_HEADERS_SQL = "SELECT shard, line_no, line FROM rating_lines WHERE line <> 'userId,itemId,rating'"
