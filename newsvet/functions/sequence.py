"""Sort keys for rows from sources with independent sequence numbers, such as a store and its input stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERA_SEQ = "decimal(38,0)"

# Keys in this era sort after those in every other era, and after any plain bigint.
LAST_ERA = 1 << 29


def seq_in_era(era: Column | int, seq: Column, part: Column | int = 0) -> Column:
    """Build a numeric sort key that orders by a small ``era``, then the 64-bit ``seq``, then the 32-bit ``part``."""
    return F.lit(era) * F.expr(f"{1 << 96}BD") + (
        seq * F.expr(f"{1 << 32}BD") + part
    ).cast(ERA_SEQ)
