"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many keys fit every executor's memory (about 200 MB).
FEW_KEYS = 2_000_000


def sent_if_few(keys: DataFrame) -> DataFrame:
    """``keys``, to be broadcast if they are few, so that the rows they select stay where they lie.

    Left to itself, adaptive execution learns the size of the keys only while it already
    shuffles the rows. The keys are counted here, so they should be stored or checkpointed.
    """
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def filter_by_keys(rows: DataFrame, keys: DataFrame, key, how: str = "left_semi",
                   keep: list[str] | None = None) -> DataFrame:
    """Rows whose ``key`` (a column or list of columns) is (``left_semi``,
    ``inner``) or is not (``left_anti``) among ``keys``; ``keep`` carries extra
    columns of ``keys`` through an inner join.

    Adaptive execution measures the distinct keys in bytes: few are broadcast,
    many are joined by a shuffle in which it splits skewed keys. See also ``sent_if_few``.
    """
    cols = [key] if isinstance(key, str) else list(key)
    return rows.join(keys.select(*cols, *(keep or [])).distinct(), cols, how)
