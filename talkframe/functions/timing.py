"""Column expressions for time: milliseconds to 25-per-second frames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAMES_PER_SECOND = 25
FRAMES_PER_MINUTE = 60 * FRAMES_PER_SECOND
FRAMES_PER_HOUR = 3600 * FRAMES_PER_SECOND


def seconds(ms: Column) -> Column:
    """Milliseconds as seconds, in double precision."""
    return ms.cast("double") / F.lit(1000.0)


def frame(ms: Column) -> Column:
    """Frame of a time: seconds times 25 in double precision, truncated."""
    return (seconds(ms) * F.lit(float(FRAMES_PER_SECOND))).cast("long")


def span_end(start_frame: Column, end_frame: Column) -> Column:
    """Exclusive end of a half-open frame span: the end frame gains one frame
    unless the span is reversed."""
    return F.when(start_frame <= end_frame, end_frame + 1).otherwise(end_frame)
