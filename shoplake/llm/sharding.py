"""Assign rows to shards by jump consistent hashing, with built-in functions only.

A key walks through growing shard counts, jumping from one count at which it would
move to the next; the last landing below the wanted count is its shard. Appending a
shard therefore moves rows into the new shard only, and no ring table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Pieces in which each shard's rows are numbered, so that no task sorts a whole shard.
PIECES = 256


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards`` (from 0). NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        here = state["next"]
        # A draw in (0, 1] that depends on the key and on where it stands.
        draw = (F.shiftrightunsigned(F.xxhash64(key, here), 11) + F.lit(1)) / F.lit(float(1 << 53))
        landing = F.least(F.floor((here + 1) / draw), F.lit(shards)).cast("long")
        return F.when(here >= shards, state).otherwise(F.struct(here.alias("at"), landing.alias("next")))

    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, start, jump, lambda state: state["at"]).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    Slots number the rows of a shard from 0 without gaps. They are counted in pieces by
    key hash: each piece is numbered alone and shifted by the sizes of those before it.
    Columns of these names are replaced. Repeated keys go to the same shard, each with
    its own slot; an empty table gives an empty result.
    """
    placed = (rows.withColumn("shard", jump_shard(F.col(key), shards))
              .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
              .withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), F.col(key)), F.lit(PIECES)).cast("int")))
    sizes = placed.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``shards * PIECES`` rows, however large the table is.
    shifts = sizes.select("shard", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("shard", "_piece").orderBy(F.col(key))
    return (placed.withColumn("_local", F.row_number().over(within) - 1)
            .join(F.broadcast(shifts), ["shard", "_piece"])
            .withColumn("slot", (F.col("_shift") + F.col("_local")).cast("long"))
            .drop("_piece", "_local", "_shift"))
