"""Size formatting as the dashboard shows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def size_mb(size_bytes) -> Column:
    """Bytes / 1048576 to two decimals, halves away from zero, as decimal(20,2).

    The division is exact in decimal arithmetic, so rounding sees the true
    value rather than a binary approximation.
    """
    b = F.col(size_bytes) if isinstance(size_bytes, str) else size_bytes
    # decimal(20,0) / decimal(10,0) keeps 11 fractional digits: far more than a
    # byte count needs to tell a true half-cent from its neighbours.
    exact = b.cast("decimal(20,0)") / F.lit(BYTES_PER_MB).cast("decimal(10,0)")
    return F.round(exact, 2).cast("decimal(20,2)")
