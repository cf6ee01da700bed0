"""Column expressions shared by the operators; all run inside the JVM."""

from tastemap.functions.columns import (
    factor_cosine,
    factor_dot,
    format_result_line,
    is_present,
    log_damping,
)

__all__ = ["factor_cosine", "factor_dot", "format_result_line", "is_present", "log_damping"]
