"""Ordered scans inside very long conversations, without one task per conversation.

A window partitioned by conversation sends all of a conversation's rows to one
task. One conversation can hold a tenth of a store fleet's messages, so the
helpers here split each conversation into chunks of consecutive ordinals,
solve the problem inside each chunk with an ordinary window, and stitch the
chunks together with a second, tiny window over one summary row per chunk.
The result is exactly what a single window over the whole conversation gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ordinals per chunk. A chunk is at most this many rows when ordinals are unique
# within a conversation, which keeps every window partition small.
CHUNK_ORDINALS = 4096


def _chunked(df: DataFrame, bucket_col: str, chunk: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(bucket_col) / F.lit(chunk)))


def previous_non_null(
    df: DataFrame,
    group: list[str],
    bucket_col: str,
    order: list[str],
    value_col: str,
    out_col: str,
    chunk: int = CHUNK_ORDINALS,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the nearest earlier row (by ``order``) where it is not NULL.

    ``order`` must start with ``bucket_col`` so chunks follow the row order.
    """
    d = _chunked(df, bucket_col, chunk)
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prev_in", F.last(value_col, ignorenulls=True).over(within))
    order_key = F.struct(*[F.col(c) for c in order])
    last_in_chunk = d.groupBy(*group, "_chunk").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), order_key)).alias("_last")
    )
    across = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select(*group, "_chunk", F.last("_last", ignorenulls=True).over(across).alias("_carry"))
    out = d.join(carry, [*group, "_chunk"], "left")
    return out.withColumn(out_col, F.coalesce(F.col("_prev_in"), F.col("_carry"))).drop(
        "_prev_in", "_carry", "_chunk"
    )


def global_sequence(df: DataFrame, bucket: Column, order: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... over the whole DataFrame in ``order``.

    ``bucket`` must be a coarsening of ``order`` (rows of a smaller bucket come
    first). Rows are numbered inside each bucket, and buckets get offsets from
    a running sum over one tiny row per bucket, so no task ever holds the whole
    table the way an unpartitioned window would.
    """
    d = df.withColumn("_bucket", bucket)
    sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(across), F.lit(0)).cast("long").alias("_offset"))
    numbered = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    out = numbered.join(offsets, "_bucket", "inner")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long")).drop(
        "_rn", "_offset", "_bucket"
    )


def sequence_numbers(
    df: DataFrame,
    group: list[str],
    bucket_col: str,
    order: list[Column | str],
    out_col: str,
    chunk: int = CHUNK_ORDINALS,
) -> DataFrame:
    """Add ``out_col``: 0, 1, 2, ... in ``order`` within each group.

    ``order`` must start with ``bucket_col``. Chunk sizes are counted with a
    grouped aggregate, turned into offsets by a running sum over the chunks of
    each group, and added to a row number inside each chunk.
    """
    d = _chunked(df, bucket_col, chunk)
    sizes = d.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    across = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group, "_chunk", F.coalesce(F.sum("_n").over(across), F.lit(0)).cast("long").alias("_offset")
    )
    within = Window.partitionBy(*group, "_chunk").orderBy(*order)
    numbered = d.withColumn("_rn", F.row_number().over(within))
    out = numbered.join(offsets, [*group, "_chunk"], "inner")
    return out.withColumn(out_col, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long")).drop(
        "_rn", "_offset", "_chunk"
    )
