"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row whose ``order`` columns sort last.

    An aggregate with ``max_by``: partial aggregation runs before the shuffle, so a key
    with many copies sends one row per map task, not all of its copies. Spark sorts by
    key for it, as the winning row cannot sit in a hash table, so ``columns`` should
    leave out long values.
    """
    columns = list(columns or [c for c in df.columns if c not in keys])
    winner = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order))
    return (df.groupBy(*keys).agg(winner.alias("_winner"))
            .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in columns]))
