"""Sorting helpers and gapless row numbering without a global single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import checkpoint_root


def group_offsets(counts: DataFrame, group: str | Sequence[str], n_col: str = "_n") -> DataFrame:
    """For each group, the total count of all groups that sort before it.

    The per-group counts are range-sorted and checkpointed (so partition ids are
    stable even if executors are lost), prefix-summed inside each partition, and
    shifted by the totals of the earlier partitions, a table with one row per
    partition.  No step gathers all groups into one task.
    """
    checkpoint_root(counts.sparkSession)
    group = [group] if isinstance(group, str) else list(group)
    ordered = counts.orderBy(*group).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    in_part = Window.partitionBy("_pid").orderBy(*group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ordered.withColumn("_run", F.sum(n_col).over(in_part))
    totals = ordered.groupBy("_pid").agg(F.sum(n_col).alias("_t"))
    # One row per partition: a bounded table, prefix-summed in one small task.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.withColumn("_base", F.coalesce(F.sum("_t").over(before), F.lit(0)))
    joined = local.join(F.broadcast(bases.select("_pid", "_base")), "_pid")
    return joined.select(*group, (F.col("_base") + F.col("_run") - F.col(n_col)).alias("_offset"))


def assign_row_ids(df: DataFrame, group: str, order: Sequence[Column], out: str = "row_id") -> DataFrame:
    """Number rows 1..N without gaps in (group, order) order.

    Row numbers are taken within each group (the same partitioning the series
    windows already use) and shifted by the group's offset.
    """
    w = Window.partitionBy(group).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = group_offsets(counts, group)
    joined = numbered.join(offsets, group)
    return joined.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_rn", "_offset")
