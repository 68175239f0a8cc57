"""Shards that each hold the same mixture of sources.

Proportional stratified interleaving: rows of each source are shuffled by a seeded hash and
ranked, ``(rank - offset) / source rows`` places them evenly on [0, 1), and cutting that common
order into equal runs gives every shard each source's share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.ordering import running_total, seeded_uniform, slices_for
from feedwright.llm.storage import durable


def interleaved_shards(
    df: DataFrame, id_col: str, source_col: str, shards: int, keep: dict[str, Column] | None = None, seed: int = 17
) -> DataFrame:
    """Assign every row to a shard; returns ``id``, the ``keep`` columns, ``shard`` and ``slot``.

    Shard sizes differ by one row at most, and slots run from 0 without gaps. NULL sources form
    a source of their own. Rows that repeat an id are told apart by the ``keep`` columns; exact
    repeats are interchangeable. An empty table gives an empty result.
    """
    keep = keep or {}
    rows = durable(
        df.select(F.col(id_col).alias("id"), F.col(source_col).alias("__source"), *(c.alias(n) for n, c in keep.items()))
    )
    tie = ["id", *keep]
    counts = rows.groupBy("__source").agg(F.count(F.lit(1)).alias("__rows"))
    total = rows.count()
    slices = slices_for(total)
    one = F.lit(1)
    shuffled = rows.withColumn("__u", seeded_uniform(seed, F.col("id")))
    ranked = running_total(shuffled, "__u", tie, one, "__rank", slices, groups=("__source",))
    sizes = counts.select(F.col("__source").alias("__of"), "__rows")
    # Each source starts at its own offset, so equally large sources don't move in step.
    placed = ranked.join(sizes, F.col("__source").eqNullSafe(F.col("__of"))).withColumn(
        "__place", (F.col("__rank") - 1 + seeded_uniform(seed, F.col("__source"))) / F.col("__rows")
    )
    order = running_total(placed, "__place", ["__source", *tie], one, "__nth", slices)
    # Shard s holds rows ceil(s * total / shards) and on; whole numbers keep the cuts exact.
    return order.withColumn("shard", F.expr(f"cast((__nth - 1) * {shards} div {max(1, total)} as int)")).select(
        "id",
        *keep,
        "shard",
        F.expr(f"__nth - 1 - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"),
    )
