"""Dense, deterministic surrogate keys computed without a single-partition sort.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task, and ``monotonically_increasing_id`` alone leaves gaps that depend on
the partitioning. Instead the rows are range-partitioned on the ordering
key and sorted inside each range; each row's position within its range is
read off ``monotonically_increasing_id`` (whose upper bits are the partition
index), the per-range counts (one small row per range) are turned into
running offsets, and those offsets are broadcast back. The result equals the
global rank for any partitioning, as long as the ordering key is unique.

Range bounds come from sampling, and two evaluations of the same range
partitioning may sample differently. The ranged rows are therefore
checkpointed once (to the session's reliable checkpoint folder) so the counts
and the positions are read from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tandemhouse.sources.workspace import checkpoint_root

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1

# Rows are ranked in parallel ranges of about this size.
ROWS_PER_KEY_RANGE = 1_000_000


def ranges_for(rows: int) -> int:
    """Number of key ranges for ranking ``rows`` rows."""
    return max(1, -(-rows // ROWS_PER_KEY_RANGE))


def dense_keys(
    df: DataFrame,
    order_cols: list[str],
    start_after: int,
    out_col: str = "id",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = ``start_after`` + the row's 1-based rank in ascending
    order of ``order_cols`` (which must identify a row)."""
    spark = df.sparkSession
    n = max(1, num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright(F.col("_mid"), _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK)))
    )
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    # One row per range: the broadcast side is bounded by the range count.
    keyed = ranged.join(F.broadcast(offsets), "_range").withColumn(
        out_col, F.lit(int(start_after)) + F.col("_offset") + F.col("_pos") + F.lit(1)
    )
    return keyed.drop("_mid", "_range", "_pos", "_offset")
