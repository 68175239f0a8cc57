"""Compare the members of groups in tasks of bounded size, however large a group is.

A group is cut into blocks, and each pair of blocks is a unit of work of its own. Units are
comparisons, not pairs of rows: each returns only what it found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.joins import salted_join

LARGEST_GROUPS = 200


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of rows to a table with one row per group, however many rows one group has.

    The rows of the largest groups by the column ``size`` are spread over many tasks. Any other group
    holds at most one in ``LARGEST_GROUPS`` of the rows. ``groups`` is read twice, so it should be stored.
    """
    largest = groups.orderBy(F.desc(size), key).limit(LARGEST_GROUPS).select(key).collect()
    named = groups.withColumnRenamed(key, "__group")
    return salted_join(rows, named, key, "__group", "inner", [r[0] for r in largest]).drop("__group")


def block_units(members: DataFrame, group: str, member: str, weight: Column, per_block: int) -> DataFrame:
    """Deal the members of every group to units; adds ``unit``, ``block`` and ``blocks``.

    Groups whose weights add up to ``per_block`` or less are one unit. Larger ones are dealt into
    blocks by a hash of ``member``, and each pair of blocks meets in one unit.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / per_block).cast("int").alias("blocks"))
    return dealt_units(members.join(sizes, group), group, member)


def dealt_units(members: DataFrame, group: str, member: str) -> DataFrame:
    """As :func:`block_units`, for members that know the number of ``blocks`` of their group."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        dealt.withColumn("__other", other)
        .withColumn("unit", F.xxhash64(group, F.least("block", "__other"), F.greatest("block", "__other")))
        .withColumn("alone", F.col("block") == F.col("__other"))
        .drop("__other")
    )


def map_units(
    df: DataFrame, unit: str, work: Callable[[pa.Table], pa.Table], schema: str, at_once: int = 1
) -> DataFrame:
    """Apply ``work`` to the rows of each unit (a long), one unit in memory at a time.

    With ``at_once``, whole units are handed over together until they hold that many rows, which
    spares the cost of a call for each of many small units.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            units = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if rows >= at_once and held[-1].column(0)[0].as_py() != units[start]:
                    yield from work(pa.Table.from_batches(held)).to_batches()
                    held, rows = [], 0
                held.append(batch.slice(start, end - start))
                rows += end - start
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    columns = [unit, *(c for c in df.columns if c != unit)]
    return df.select(columns).repartition(unit).sortWithinPartitions(unit).mapInArrow(run, schema)
