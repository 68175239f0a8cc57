"""Running totals over a shuffled order, without one task ever holding a whole group.

A window over a source that holds a third of all rows would sort it in a single task. Here the
order key is a number spread evenly over [0, 1), so each group is cut into slices of that key:
rows are numbered inside their slice, and slice totals give each slice its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 5_000
_HASH_RANGE = float(1 << 53)


def seeded_uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(_HASH_RANGE)


def slices_for(rows: int, rows_per_slice: int = ROWS_PER_SLICE) -> int:
    """How many slices keep the largest possible group near ``rows_per_slice`` rows each."""
    return max(1, -(-rows // rows_per_slice))


def running_total(
    df: DataFrame,
    key: str,
    tie: list[str],
    amount: Column,
    name: str,
    slices: int,
    groups: tuple[str, ...] = (),
    together: bool = False,
) -> DataFrame:
    """Add ``name``: the total of ``amount`` up to and including each row of its group.

    Rows are ordered by ``key`` (a double in [0, 1)) and then by the columns ``tie``, which must
    make the order total. NULL amounts count as zero. With ``together``, rows that tie in all of
    these share one total, which includes them all.
    """
    part = [*groups, "__slice"]
    df = df.withColumn("__amount", F.coalesce(amount, F.lit(0)).cast("long")).withColumn(
        "__slice", F.least(F.floor(F.col(key) * slices), F.lit(slices - 1)).cast("int")
    )
    totals = df.groupBy(*part).agg(F.sum("__amount").alias("__total"))
    before = Window.partitionBy(*groups).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *(F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)),
        F.col("__slice").alias("__s"),
        F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__before"),
    )
    ordered = Window.partitionBy(*part).orderBy(key, *tie)
    frame = ordered.rangeBetween if together else ordered.rowsBetween
    inside = frame(Window.unboundedPreceding, Window.currentRow)
    on = F.col("__slice") == F.col("__s")
    for i, g in enumerate(groups):
        on = on & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    return (
        df.withColumn("__inside", F.sum("__amount").over(inside))
        .join(offsets, on)
        .withColumn(name, F.col("__before") + F.col("__inside"))
        .drop("__before", "__inside", "__slice", "__amount", "__s", *(f"__g{i}" for i in range(len(groups))))
    )
