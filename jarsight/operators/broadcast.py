"""Broadcasting a small per-key table only when its measured size allows it.

The planner's estimate for an aggregation's output is the size of its input,
so a per-site table built from a large log is never broadcast on its own,
and every row of the log is shuffled to meet it. ``bounded_broadcast``
measures the table with one small job (row count and text length) and marks
it for broadcast only when that measured size is under the session's
broadcast threshold; otherwise the join stays a shuffle join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-row overhead of an unsafe row: null bits, fixed-width slots, offsets.
ROW_OVERHEAD_BYTES = 16
FIXED_SLOT_BYTES = 8

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_threshold(spark) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when disabled."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not match or match.group(2) not in _UNITS:
        return -1
    return int(match.group(1)) * _UNITS[match.group(2)]


def bounded_broadcast(table: DataFrame, text_columns: list[str]) -> DataFrame:
    """``table`` with a broadcast hint when its measured size is under the threshold, else unchanged.

    The size is the rows times the fixed slots plus the total length of the
    text columns, measured by one aggregation over ``table``.
    """
    limit = broadcast_threshold(table.sparkSession)
    if limit <= 0:
        return table
    lengths = [F.coalesce(F.sum(F.octet_length(c)), F.lit(0)) for c in text_columns]
    row = table.agg(F.count(F.lit(1)).alias("n"), *[x.alias(f"t{i}") for i, x in enumerate(lengths)]).first()
    rows, text = row[0], sum(row[1:])
    per_row = ROW_OVERHEAD_BYTES + FIXED_SLOT_BYTES * len(table.columns)
    return F.broadcast(table) if rows * per_row + text <= limit else table
