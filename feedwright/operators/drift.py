"""Landed files whose contents have shifted, found by comparing small summaries.

A file's summary holds, for each column, some of its values in order with the number of rows at each
and before it since the last. Between two of them lie less than 1 / ``FILE_POINTS`` of the rows.
Summaries can be stored: to judge a new file, only the new file is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_POINTS = 400
TABLE_POINTS = 1_000


def summarise_files(rows: DataFrame, columns: list[str], file_col: str = "file_name") -> DataFrame:
    """Summaries of the files in ``rows``: ``file_name, column_name, value, at, before, row_count``.

    ``at`` counts the rows with the value and ``before`` those between it and the last listed value.
    NULL comes first and is always listed if it occurs.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns)))
    counts = rows.select(F.col(file_col).alias("file_name"), cells.alias("cell")).groupBy(
        "file_name", "cell.column_name", "cell.value"
    ).agg(F.count(F.lit(1)).alias("at"))
    own = Window.partitionBy("file_name", "column_name")
    ordered = own.orderBy(F.asc_nulls_first("value"))
    ranked = counts.withColumn("upto", F.sum("at").over(ordered)).withColumn("row_count", F.sum("at").over(own))
    listed = ranked.where(_crosses(F.col("upto") - F.col("at"), F.col("upto"), F.col("row_count"), FILE_POINTS) | F.col("value").isNull())
    before = F.col("upto") - F.col("at") - F.coalesce(F.lag("upto").over(ordered), F.lit(0))
    return listed.select("file_name", "column_name", "value", "at", before.alias("before"), "row_count")


def _crosses(start: Column, end: Column, total: Column, points: int) -> Column:
    """Whether a share of ``total`` that is a multiple of 1 / ``points`` lies after ``start``, up to ``end``."""
    return F.floor(end * points / total) > F.floor(start * points / total)


def file_drift(summaries: DataFrame, threshold: float = 0.2) -> DataFrame:
    """How far each column of a file differs from the same column of all other files together.

    ``drift`` is the largest difference between the two shares of rows up to any value, at most 0.02
    off, and NULL without another file. ``changed`` tells whether it exceeds ``threshold``.

    Both shares are compared at points common to all files, chosen so that few rows of the other
    files lie between two of them, also when one file holds most rows.
    """
    files = summaries.select("file_name", "row_count").distinct()
    largest = files.agg(F.max(F.struct("row_count", "file_name")).alias("f"), F.sum("row_count").alias("total"))
    largest = largest.select(F.col("f.file_name").alias("largest"), F.col("f.row_count").alias("most"), "total")
    sized = summaries.join(F.broadcast(largest))
    both = F.col("at") + F.col("before")
    # Each row weighs once among all rows and once more among those outside the largest file.
    rest = F.when(F.col("file_name") != F.col("largest"), both / (F.col("total") - F.col("most"))).otherwise(0.0)
    values = sized.groupBy("column_name", "value").agg(F.sum(both / F.col("total") + rest).alias("weight"))
    ordered = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("value"))
    reached = values.withColumn("upto", F.sum("weight").over(ordered))
    point = _crosses(F.col("upto") - F.col("weight"), F.col("upto"), F.lit(2.0), 2 * TABLE_POINTS)
    earlier = F.coalesce(F.sum(point.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = reached.select(
        F.col("column_name").alias("_column"), F.col("value").alias("_value"), point.alias("point"), earlier.alias("place")
    )
    same = (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value"))
    placed = summaries.join(places, same)
    # Rows before a point, or at a value between two points, count before the next point.
    parts = [F.sum("before") + F.sum(F.when(~F.col("point"), F.col("at")).otherwise(0)), F.sum(F.when(F.col("point"), F.col("at")).otherwise(0))]
    names = ["before", "at"]
    own = placed.groupBy("file_name", "column_name", "place", "row_count").agg(*(p.alias(n) for p, n in zip(parts, names)))
    table = own.groupBy("column_name", "place").agg(*(F.sum(n).alias(f"all_{n}") for n in names))
    by_place = Window.partitionBy("column_name").orderBy("place")
    table = table.withColumn("all_upto", F.sum(F.col("all_before") + F.col("all_at")).over(by_place))
    upto = F.sum(F.col("before") + F.col("at")).over(Window.partitionBy("file_name", "column_name").orderBy("place"))
    met = own.withColumn("upto", upto).join(table, ["column_name", "place"]).join(F.broadcast(largest.select("total")))

    def apart(mine: Column, everyone: Column) -> Column:
        return F.abs(mine / F.col("row_count") - (everyone - mine) / (F.col("total") - F.col("row_count")))

    at_point = apart(F.col("upto"), F.col("all_upto"))
    before_point = apart(F.col("upto") - F.col("at"), F.col("all_upto") - F.col("all_at"))
    last_point = apart(F.col("upto") - F.col("at") - F.col("before"), F.col("all_upto") - F.col("all_at") - F.col("all_before"))
    others = F.col("total") > F.col("row_count")
    drift = met.groupBy("file_name", "column_name").agg(F.max(F.when(others, F.greatest(at_point, before_point, last_point))).alias("drift"))
    nulls = summaries.groupBy("file_name", "column_name", "row_count").agg(
        (F.sum(F.when(F.col("value").isNull(), F.col("at")).otherwise(0)) / F.col("row_count")).alias("null_share")
    )
    return nulls.join(drift, ["file_name", "column_name"]).select(
        "file_name", "column_name", "row_count", "null_share", "drift", (F.col("drift") > threshold).alias("changed")
    )
