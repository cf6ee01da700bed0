"""Scalar column expressions.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation (or, for the array ones, inside the JVM) and
never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(key: Column | str) -> Column:
    """True when a key is neither NULL nor the empty string.

    Keys are not trimmed or case-folded: ``' '`` and ``'a '`` are present.
    """
    k = _col(key)
    return k.isNotNull() & (k != F.lit(""))


def log_damping(x: Column | str) -> Column:
    """``log2(1 + x)`` in double; damps repeated signals so that heavy use grows slowly."""
    return F.log2(F.lit(1.0) + _col(x).cast("double"))


def factor_dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length numeric arrays, summed in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )


def factor_cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two numeric arrays in double; 0.0 when either vector is all zeros."""
    norms = F.sqrt(factor_dot(a, a)) * F.sqrt(factor_dot(b, b))
    return F.when(norms == 0.0, F.lit(0.0)).otherwise(factor_dot(a, b) / norms)


def format_result_line(*cols: Column | str) -> Column:
    """Render ids and a score as one comma-separated text line.

    Doubles are written with Spark's shortest round-trip spelling, so the text
    reads back as exactly the same double.
    """
    return F.concat_ws(",", *[_col(c).cast("string") for c in cols])
