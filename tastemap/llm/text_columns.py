"""Column expressions on whole texts: ASCII lower case, and where a pattern matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space characters, and the pattern of a run of them.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII texts take the faster built-in path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def match_spans(text: Column, pattern: Column | str, context: int = 0) -> Column:
    """Every leftmost non-overlapping match as array<struct<start, end, match, before>>.

    Positions count code points and the end is exclusive.  `before` holds up to
    `context` characters between the match and the previous one.  A pattern must
    not match the empty string.
    """
    pattern = pattern if isinstance(pattern, Column) else F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        before = F.right(part["gap"], F.lit(context)) if context else F.lit("")
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"), before.alias("before"))
        return F.when(part["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        )

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
