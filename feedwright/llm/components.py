"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import durable
from feedwright.operators.joins import salted_join

HUBS = 200  # ids whose links are spread; any other has at most one in a hundred


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links between two id columns; returns ``id`` and ``root``.

    ``root`` is the smallest id of the component; roots themselves are not listed, and links of an
    id to itself are ignored. Each step moves every id nearer to its root, so the number of steps
    grows with the logarithm of the longest chain. Neither links nor components leave the
    executors; only a count and a checksum come back to see whether anything changed, with the ids
    that have the most links. The links of these are spread over many tasks.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).where("id > root").distinct()
    stars, state, hubs = _kept(stars)
    while state[0]:
        before = state
        stars, state, hubs = _kept(_small_star(_large_star(stars, hubs), hubs))
        if state == before:
            break
    return stars


def _kept(stars: DataFrame) -> tuple[DataFrame, tuple, list[int]]:
    """The stored links, their number and checksum, and the ids with the most links."""
    stars = durable(stars)
    checksum = F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))
    state = tuple(stars.agg(F.count(F.lit(1)), checksum).first())
    ends = stars.select(F.explode(F.array("id", "root")).alias("end")).groupBy("end").count()
    hubs = ends.orderBy(F.desc("count"), "end").limit(HUBS).collect()
    return stars, state, [r["end"] for r in hubs]


def _large_star(stars: DataFrame, hubs: list[int]) -> DataFrame:
    """Link each id's larger neighbours to the smallest id of its neighbourhood."""
    near = stars.select("id", F.col("root").alias("near")).union(stars.select("root", "id"))
    least = near.groupBy(F.col("id").alias("centre")).agg(F.min("near").alias("least"))
    return (
        salted_join(near.where("near > id"), least, "id", "centre", "inner", hubs)
        .select(F.col("near").alias("id"), F.least("least", "id").alias("root"))
        .distinct()
    )


def _small_star(stars: DataFrame, hubs: list[int]) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    least = stars.groupBy(F.col("id").alias("centre")).agg(F.min("root").alias("least"))
    others = salted_join(stars, least, "id", "centre", "inner", hubs).where("root > least").select("root", "least")
    return others.union(least).toDF("id", "root").distinct()
