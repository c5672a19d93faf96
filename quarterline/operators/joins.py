"""Join helpers shared by the jobs.

Small dimensions are broadcast only behind a size check: Catalyst's own
estimate of the optimized plan (file sizes for a scan, reduced by filters and
projections) must be under ``max_bytes``. A side over the limit is joined by a
regular shuffle join instead, and adaptive execution may still turn that into a
broadcast once the real size is known at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for an explicit broadcast: a side must fit in every executor, and stored bytes grow severalfold in memory.
DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_checked(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``, else ``df``."""
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df
