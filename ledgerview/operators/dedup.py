"""Latest version per natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.operators.joins import FEW_KEYS
from ledgerview.session import checkpoint_dir


def latest_per_key(df: DataFrame, key: str | list[str], order: str = "_ingested_at") -> DataFrame:
    """Keep the most recently landed row of each key, of one column or several; a row with a
    NULL there has no identity and is dropped.

    The winner has the greatest ``order`` value; ties (rows landed by the same
    run) go to the row greatest in its remaining columns, compared in column
    order with NULL lowest, so the choice never depends on row order.

    Planned as ``max(struct(order, other columns...))`` grouped by key rather
    than a ``row_number`` window: the aggregate combines map-side, so a key
    with a huge number of repeated versions is reduced on every mapper
    before the shuffle instead of being sorted whole in one task.
    """
    keys = [key] if isinstance(key, str) else key
    rest = [c for c in df.columns if c not in (*keys, order)]
    packed = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in rest])
    winners = df.dropna(subset=keys).groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return winners.select(
        *keys, *[F.col("_latest")[c].alias(c) for c in [order] + rest]
    ).select(*df.columns)


def latest_where_few_repeat(df: DataFrame, key: str) -> DataFrame:
    """The rows of ``latest_per_key`` for a large table in which most keys occur once.

    Only the keys are shuffled to find those that occur again. If they are few, they are
    broadcast and only their rows are compared; all other rows stay where they lie.
    """
    checkpoint_dir(df.sparkSession)
    repeated = df.dropna(subset=[key]).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(key).checkpoint()
    if repeated.count() > FEW_KEYS:
        return latest_per_key(df, key)
    repeated = F.broadcast(repeated)
    latest = latest_per_key(df.join(repeated, key, "left_semi").select(*df.columns), key).checkpoint()
    return df.dropna(subset=[key]).join(repeated, key, "left_anti").select(*df.columns).unionByName(latest)
