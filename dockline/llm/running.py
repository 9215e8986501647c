"""Running totals over a large order without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pieces that an order over 64-bit hashes is cut into; a window sorts one piece.
HASH_PIECES = 4096


def hash_piece(key: str | Column) -> Column:
    """The piece of the order that a uniform 64-bit hash falls in; pieces ascend with the hash."""
    return F.shiftright(key, 52).cast("int")


def add_running_totals(rows: DataFrame, groups: list[str], piece: str, order: list[str | Column],
                       totals: dict[str, str]) -> DataFrame:
    """Add what the earlier rows of the same group sum up to.

    ``totals`` maps each new column to the BIGINT column that it sums.
    ``piece`` is an integer column that never falls along ``order``.  Totals
    run inside each piece; the sums of earlier pieces are then added from a
    table with one row per group and piece, so a group that holds most rows is
    spread over as many tasks as it has pieces.
    """
    keys = [*groups, piece]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups, F.lit(0)).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(*[F.sum(value).alias(f"{name}_sum") for name, value in totals.items()])
    offsets = sums.select(*[F.col(k).alias(f"{k}_key") for k in keys],
                          *[F.coalesce(F.sum(f"{name}_sum").over(earlier), F.lit(0)).alias(f"{name}_offset") for name in totals])
    local = rows.select("*", *[F.coalesce(F.sum(value).over(inside), F.lit(0)).alias(f"{name}_local")
                               for name, value in totals.items()])
    match = F.lit(True)
    for k in keys:
        match = match & local[k].eqNullSafe(offsets[f"{k}_key"])
    joined = local.join(offsets, match)
    return joined.select(*[joined[c] for c in rows.columns],
                         *[(F.col(f"{name}_local") + F.col(f"{name}_offset")).alias(name) for name in totals])
