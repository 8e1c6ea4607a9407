"""Ordered-series building blocks that never put a whole series into one task.

A lab sheet (or any long ordered series) is cut into blocks of ``block_rows``
consecutive positions. Windows run per (series, block); what a block needs from
before it travels in a small per-block "carry" table (prefix sums, last valid
value) or as an overlap copy of the previous block's last rows. Both are O(blocks),
so a series of any length is processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def dense_position(df: DataFrame, group: str, order: str, out: str = "position",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """0-based rank of ``order`` within ``group`` (values of ``order`` distinct per group).

    Ranks inside (group, block of ``order`` values) plus the count of rows in earlier
    blocks, taken from a per-block count table.
    """
    blk = F.floor(F.col(order) / block_rows).cast("long")
    tagged = df.withColumn("_pblk", blk)
    counts = tagged.groupBy(group, "_pblk").agg(F.count(F.lit(1)).alias("_pn"))
    w_blocks = Window.partitionBy(group).orderBy("_pblk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_poff", F.coalesce(F.sum("_pn").over(w_blocks), F.lit(0))).drop("_pn")
    w_in = Window.partitionBy(group, "_pblk").orderBy(order)
    ranked = tagged.withColumn("_prank", F.row_number().over(w_in) - 1)
    return (ranked.join(offsets, [group, "_pblk"])
            .withColumn(out, (F.col("_poff") + F.col("_prank")).cast("long"))
            .drop("_pblk", "_poff", "_prank"))


def with_history_blocks(df: DataFrame, group: str, pos: str, overlap: int,
                        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Tag rows with ``_blk`` and add copies of the ``overlap`` rows before each block.

    Copies carry ``_ctx = true``; a window over (group, _blk) then sees every row's
    ``overlap`` predecessors. Callers drop the context rows after the window.
    """
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    start_of_next = (blk + 1) * block_rows
    copy_next = F.col(pos) >= start_of_next - overlap
    blocks = F.when(copy_next, F.array(F.struct(blk.alias("b"), F.lit(False).alias("c")),
                                       F.struct((blk + 1).alias("b"), F.lit(True).alias("c")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("c"))))
    return (df.withColumn("_bc", F.explode(blocks))
            .withColumn("_blk", F.col("_bc.b")).withColumn("_ctx", F.col("_bc.c")).drop("_bc"))


def block_carry_last(df: DataFrame, group: str, pos: str, value: str, block_rows: int = BLOCK_ROWS,
                     reverse: bool = False) -> DataFrame:
    """Per (group, block): the last (or with ``reverse`` the first) valid (pos, value) of the
    nearest earlier (later) block that has one. Columns: group, _blk, _carry struct<p, v>.
    """
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    valid = df.where(F.col(value).isNotNull()).withColumn("_blk", blk)
    pv = F.struct(F.col(pos).alias("p"), F.col(value).alias("v"))
    per = valid.groupBy(group, "_blk").agg((F.min(pv) if reverse else F.max(pv)).alias("_edge"))
    # Every block of the group needs an entry, including blocks without a valid value.
    all_blocks = df.select(group, blk.alias("_blk")).distinct()
    joined = all_blocks.join(per, [group, "_blk"], "left")
    if reverse:
        w = Window.partitionBy(group).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return joined.select(group, "_blk", F.last("_edge", ignorenulls=True).over(w).alias("_carry"))


def nearest_valid(df: DataFrame, group: str, pos: str, value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds ``_prev`` and ``_next``: the nearest rows before / after with a non-null ``value``,
    as struct<p, v>, found with block-local running windows plus the block carries.
    """
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    tagged = df.withColumn("_blk", blk)
    prev_c = block_carry_last(df, group, pos, value, block_rows).withColumnRenamed("_carry", "_pc")
    next_c = block_carry_last(df, group, pos, value, block_rows, reverse=True).withColumnRenamed("_carry", "_nc")
    pv = F.when(F.col(value).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))
    w_back = Window.partitionBy(group, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    w_fwd = Window.partitionBy(group, "_blk").orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumns({"_pv": pv}).withColumns({
        "_lp": F.last("_pv", ignorenulls=True).over(w_back),
        "_ln": F.last("_pv", ignorenulls=True).over(w_fwd)})
    out = local.join(prev_c, [group, "_blk"], "left").join(next_c, [group, "_blk"], "left")
    return (out.withColumn("_prev", F.coalesce("_lp", "_pc")).withColumn("_next", F.coalesce("_ln", "_nc"))
            .drop("_pv", "_lp", "_ln", "_pc", "_nc", "_blk"))


def running_sum(df: DataFrame, group: str, pos: str, value: Column, out: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inclusive running sum of ``value`` in ``pos`` order within ``group``, block-parallel."""
    blk = F.floor(F.col(pos) / block_rows).cast("long")
    tagged = df.withColumn("_blk", blk).withColumn("_rv", value)
    totals = tagged.groupBy(group, "_blk").agg(F.sum("_rv").alias("_bt"))
    w_blocks = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_boff", F.coalesce(F.sum("_bt").over(w_blocks), F.lit(0))).drop("_bt")
    w_in = Window.partitionBy(group, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_rs", F.sum("_rv").over(w_in))
    return (local.join(offsets, [group, "_blk"])
            .withColumn(out, F.col("_boff") + F.col("_rs")).drop("_blk", "_rv", "_boff", "_rs"))
