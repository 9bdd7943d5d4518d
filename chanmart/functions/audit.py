"""Audit time stamps of loads and builds."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_audit_time(df: DataFrame, column: str = "updated_at", at: datetime.datetime | None = None) -> DataFrame:
    """Set ``column`` to the build time (one value per query), or to ``at`` when given, as in tests."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, stamp)
