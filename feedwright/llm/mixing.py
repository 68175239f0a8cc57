"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time is the number of
words its source has served up to and including it, divided by the source's target. Taking
documents by finish time until the budget is spent serves all queues in proportion to their
targets. A source whose target exceeds its size is served again from its start, up to ``repeats``
times in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.ordering import running_total, seeded_uniform, slices_for
from feedwright.llm.storage import durable

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space (space, tab to carriage return); NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Targets for a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn and share the total size.
    No target exceeds ``repeats`` times its source's size; what is cut off goes to the other
    sources by weight. With the sources ordered by size per weight, the cut-off ones come first,
    so one pass finds the share per weight at which the rest takes exactly what is left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("__w", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    cap = F.col("source_size") * F.lit(float(repeats))
    by_room = Window.orderBy("__room", "__w", F.col("source").isNull(), "source")
    seen = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.when(F.col("__share") <= F.col("__room"), F.col("__share"))
    return (
        weighted.withColumn("__cap", cap)
        .withColumn("__room", F.col("__cap") / F.col("__w"))
        .withColumn(
            "__share",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(seen), F.lit(0.0)))
            / F.sum("__w").over(rest),
        )
        .withColumn("__level", F.max(level).over(everything))
        .select("source", "source_size", F.least("__cap", F.col("__w") * F.col("__level")).alias("target"))
    )


def fair_queue_mix(
    df: DataFrame,
    id_col: str,
    source_col: str,
    size: Column,
    weights: tuple[int, ...] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 29,
) -> DataFrame:
    """Mix all rows to the weights; returns ``id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``times`` (how often the mix takes the row, 0 to ``repeats``).

    The budget is the total size of the table. Rows of size 0 are never taken; NULL sources form
    one source; rows that repeat an id, source and size are taken equally often; an empty table
    gives an empty result. The order depends only on ids, sizes and the seed, so reruns agree.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    rows = durable(rows)
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    slices = slices_for(total[0])
    targets = source_targets(per_source, weights, repeats).withColumnRenamed("source", "__of")
    queued = running_total(
        rows.withColumn("__u", seeded_uniform(seed, F.col("id"))),
        "__u", ["id", "size"], F.col("size"), "__served", slices, groups=("source",), together=True,
    ).join(targets, F.col("source").eqNullSafe(F.col("__of")))
    # Virtual finish time of each serving of the row: 1 is where its source reaches its target.
    finish = F.transform(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda turn: (F.col("__served") + turn * F.col("source_size")) / F.col("target"),
    )
    queued = durable(
        queued.withColumn("__finish", F.when((F.col("size") > 0) & (F.col("target") > 0), finish)).drop("__of", "__u", "__served")
    )
    end = _budget_time(queued.select("size", F.explode("__finish").alias("at")), total[1], slices * repeats)
    times = F.coalesce(F.size(F.filter("__finish", lambda at: at <= F.lit(end))), F.lit(0))
    return queued.select("id", "source", "size", "source_size", "target", F.when(F.col("__finish").isNull(), 0).otherwise(times).alias("times"))


def _budget_time(servings: DataFrame, budget: int, slices: int) -> float:
    """The latest virtual time by which all servings together stay within the budget.

    All sources reach their targets at time 1, and the targets add up to the budget, so the end
    lies near 1. Slice totals find the slice where the budget runs out; only that slice's
    servings are then sorted.
    """
    sliced = servings.where("at < 2").withColumn("slice", F.floor(F.col("at") * (slices / 2)))
    order = Window.orderBy("slice")
    run = sliced.groupBy("slice").agg(F.sum("size").alias("size")).withColumn("so_far", F.sum("size").over(order))
    over = run.where(F.col("so_far") > budget).orderBy("slice").first()
    if over is None:
        return 2.0
    inside = sliced.where(F.col("slice") == over["slice"]).groupBy("at").agg(F.sum("size").alias("size"))
    left = budget - (over["so_far"] - over["size"])
    fits = inside.withColumn("so_far", F.sum("size").over(Window.orderBy("at"))).where(F.col("so_far") <= left)
    last = fits.agg(F.max("at")).first()[0]
    return last if last is not None else over["slice"] / (slices / 2) - 1e-12
