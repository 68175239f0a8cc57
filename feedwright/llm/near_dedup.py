"""Near-duplicate texts by MinHash bands, odd sketches and a check on the full shingle sets.

1. Each text's set of word shingles gets ``SAMPLES`` MinHash samples. Texts that agree on all
   samples of a band are in one bucket.
2. An odd sketch folds the samples into a bitmap by parity. The bits in which two sketches differ
   estimate the similarity of two sets, most precisely when it is high. Texts of a bucket whose
   sketches put them near the threshold or above form a cluster.
3. Only the texts of clusters are fetched, and compared on their full sets where the sketches agree.
   Both steps return links that join two parts of a bucket or cluster, never all pairs.

With 32 bands of 4 samples, a pair at exactly 0.75 shares no bucket with a chance of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import slices
from feedwright.llm.components import connected_components
from feedwright.llm.grouped import block_units, dealt_units, join_groups, map_units
from feedwright.llm.shingles import mix, multipliers, shingle_set
from feedwright.llm.storage import durable

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SKETCH_SLACK = 0.2  # five standard errors of the sketch estimate
SKETCHES_PER_BLOCK = 5_000
SKETCHES_AT_ONCE = 5_000  # small buckets are handed over together
SHINGLES_PER_BLOCK = 150_000
SHINGLES_AT_ONCE = 2048

_SEEDS, _BAND_SEEDS = multipliers(SAMPLES, 11), multipliers(BANDS, 13)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[start : start + SHINGLES_AT_ONCE]
        np.minimum(lowest, (part[None, :] * _SEEDS[:, None]).min(1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band, equal for two texts when all samples of the band are."""
    grouped = mix(samples).reshape(BANDS, ROWS) * _BAND_SEEDS[:ROWS]
    return mix(grouped.sum(1, dtype=np.uint64) * _BAND_SEEDS + np.arange(BANDS, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Bitmap in which a bit is set when an odd number of samples falls on it."""
    at = (mix(samples + _SEEDS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits = (np.bincount(at, minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(bits).view(np.uint64)


def sketch_similarity(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one set to many, from the bits in which sketches differ."""
    differ = np.bitwise_count(others ^ sketch).sum(1).astype(np.float64)
    inside = np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(inside)


def near_duplicates(df: DataFrame, id_col: str, text_col: str, percent: int = 75, words: int = 5) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (``id`` is that smallest id). Texts that are NULL or without words are linked with
    nothing; shorter texts than a shingle are one shingle. Ids should be unique: rows that repeat
    an id are compared as versions of one text.
    """
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = durable(_signatures(texts, words))
    # Texts with equal sets are linked; one of them stands for all from here on.
    same = ["set_a", "set_b"]
    distinct = sets.where("n_shingles > 0").groupBy(*same).agg(
        F.min("id").alias("first"), F.max("n_shingles").alias("weight"),
        F.min_by("bands", "id").alias("bands"), F.min_by("sketch", "id").alias("sketch"),
    )
    distinct = durable(distinct)
    clusters = _clusters(distinct.select(F.col("first").alias("id"), "bands", "sketch"), percent)
    members = (
        clusters.join(distinct.select(F.col("first").alias("id"), "weight", "sketch"), "id")
        .join(texts, "id")
    )
    links = _verified_links(members, percent, words)
    roots = connected_components(links).select(F.col("id").alias("first"), "root")
    named = distinct.select(*same, "first").join(roots, "first", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "first")).otherwise(F.col("id"))
    return (
        sets.select("id", "n_shingles", *same)
        .join(named, same, "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    """Set size, a 128-bit digest of the whole set, band keys and odd sketch of every text."""

    def describe(text: str) -> tuple:
        found = shingle_set(text, words)
        if not len(found):
            return 0, 0, 0, None, None
        samples = minhash(found)
        digests = (found.sum(dtype=np.uint64), mix(found * _SEEDS[0]).sum(dtype=np.uint64))
        a, b = np.array(digests, np.uint64).view(np.int64).tolist()
        return len(found), a, b, band_keys(samples).view(np.int64), odd_sketch(samples).tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        for batch in slices(batches):
            columns = zip(*(describe(t) for t in batch.column(1).to_pylist()))
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"]
    return texts.mapInArrow(work, "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def _clusters(distinct: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``cluster`` of all texts that share a bucket and a similar sketch with another."""
    banded = distinct.select("id", F.explode("bands").alias("band"))
    members = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size"), members).where("size > 1")
    # Very similar texts meet in most bands; of buckets with the same members, one is enough.
    buckets = durable(buckets.groupBy("size", "members").agg(F.min("band").alias("band")).drop("members"))
    blocks = F.ceil(F.col("size") / SKETCHES_PER_BLOCK).cast("int").alias("blocks")
    met = join_groups(banded, buckets, "band", "size").select("id", "band", blocks)
    units = dealt_units(met.join(distinct.select("id", "sketch"), "id"), "band", "id")
    least = percent / 100 - SKETCH_SLACK

    def work(table: pa.Table) -> pa.Table:
        unit, ids, sketches = table["unit"].to_numpy(), table["id"].to_numpy(), _sketches(table)
        cuts = [0, *(np.flatnonzero(unit[1:] != unit[:-1]) + 1).tolist(), len(unit)]
        links = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            near = sketches[start:end]
            found = _joining_links(end - start, lambda i, rest: rest[sketch_similarity(near[i], near[rest]) >= least])
            links += [(start + i, start + j) for i, j in found]
        return _link_table(ids, links)

    near = map_units(units.select("unit", "id", "sketch"), "unit", work, "a long, b long", SKETCHES_AT_ONCE)
    stars = connected_components(near)
    return stars.select("id", F.col("root").alias("cluster")).union(stars.select("root", "root").distinct())


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)


def _joining_links(rows: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all similar rows into parts; rows already in one part aren't compared."""
    part = np.arange(rows)
    links = []
    for i in range(rows - 1):
        rest = np.flatnonzero(part[i + 1 :] != part[i]) + i + 1
        if not len(rest):
            continue
        for j in similar(i, rest):
            if part[i] != part[j]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _link_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pa.array(ids[ends[:, 0]], pa.int64()), "b": pa.array(ids[ends[:, 1]], pa.int64())})


def _verified_links(members: DataFrame, percent: int, words: int) -> DataFrame:
    units = block_units(members, "cluster", "id", F.col("weight"), SHINGLES_PER_BLOCK)
    least = percent / 100 - SKETCH_SLACK

    def work(unit: pa.Table) -> pa.Table:
        sets = [shingle_set(t, words) for t in unit["text"].to_pylist()]
        sketches = _sketches(unit)

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            rest = rest[sketch_similarity(sketches[i], sketches[rest]) >= least]
            return rest[_similar(sets[i], [sets[j] for j in rest], percent)] if len(rest) else rest

        return _link_table(unit["id"].to_numpy(), _joining_links(len(sets), similar))

    return map_units(units.select("unit", "id", "text", "sketch"), "unit", work, "a long, b long")


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets reach the similarity with ``one``, in whole numbers on the full sets."""
    sizes = np.array([len(o) for o in others])
    every = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
    shared = np.add.reduceat((one[at] == every).astype(np.int64), np.concatenate(([0], np.cumsum(sizes)[:-1])))
    return 100 * shared >= percent * (len(one) + sizes - shared)
