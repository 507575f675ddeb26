"""The previous message in each topic partition, without one task per partition.

A topic partition can hold a large share of all messages, so a window over a whole
partition would put that share into one task. Offsets are instead cut into fixed
ranges (buckets): the window runs per (topic, partition, bucket), and the first
message of a bucket takes its predecessor from the last message of the nearest
earlier non-empty bucket, found from a small table of one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket; about a million messages per window task.
DEFAULT_BUCKET_SIZE = 1 << 20


def with_previous(messages: DataFrame, carry: Sequence[str],
                  bucket_size: int = DEFAULT_BUCKET_SIZE,
                  group: Sequence[str] = ("topic", "partition"),
                  order: str = "offset", bucket: Column | None = None) -> DataFrame:
    """Add ``previous_<order>`` and ``previous_<c>`` for each ``c`` in ``carry``.

    The previous row of a row is the one in the same ``group`` with the greatest
    smaller ``order`` value; the first row of a group gets NULLs. ``bucket`` cuts an
    ``order`` that is not a number; it must rise with it.
    """
    group = list(group)
    prev_cols = [order, *carry]
    if bucket is None:
        bucket = F.floor(F.col(order) / F.lit(bucket_size))
    bucketed = messages.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(order)
    local = bucketed.select(
        "*", *[F.lag(c).over(in_bucket).alias(f"_local_prev_{c}") for c in prev_cols])

    tails = (bucketed.groupBy(*group, "_bucket")
             .agg(F.max_by(F.struct(*prev_cols), F.col(order)).alias("_tail")))
    across = Window.partitionBy(*group).orderBy("_bucket")
    tails = tails.select(*group, "_bucket", F.lag("_tail").over(across).alias("_prev_tail"))

    joined = local.join(tails, [*group, "_bucket"], "left")
    first_in_bucket = F.col(f"_local_prev_{order}").isNull()
    out = joined.select(
        *messages.columns,
        *[F.when(first_in_bucket, F.col(f"_prev_tail.{c}"))
          .otherwise(F.col(f"_local_prev_{c}")).alias(f"previous_{c}") for c in prev_cols])
    return out
