"""Equi-joins of orders to users, by shuffle or by broadcast.

The shuffle join hashes both sides on the key and merges sorted partitions.
A hot key (one user placing a large share of the orders) makes one partition
large; adaptive execution splits such a partition into several tasks at run
time and replays the matching user rows into each, so the join stays
complete and balanced without salting the keys by hand.

The broadcast join ships the user side to every task instead, which removes
the shuffle of the large side.  It first checks the user side against a row
budget, and refuses a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest user side, in rows, that is broadcast.  At a few dozen bytes per
# user row this keeps the broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def shuffle_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner sort-merge join that shuffles both sides; neither side is broadcast."""
    return left.join(right.hint("shuffle_merge"), left[left_key] == right[right_key], "inner")


def broadcast_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join with ``right`` broadcast to every task.

    The check counts ``right`` once.  Over budget it raises, so a growing
    dimension never overwhelms executors and the join never changes silently.
    """
    rows = right.count()
    if rows > max_rows:
        raise ValueError(f"{rows} rows are too many to broadcast (limit {max_rows}); use shuffle_join, as orders_users_join does")
    return left.join(F.broadcast(right), left[left_key] == right[right_key], "inner")
