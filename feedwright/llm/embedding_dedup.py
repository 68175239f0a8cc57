"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

1. Rotations learned from a bounded sample turn vectors into balanced binary codes: each
   alternates between signing the rotated vectors and fitting the rotation to the signs.
2. The bits are cut into substrings, each the key of a table of its own. Vectors that agree on a
   substring meet in one bucket, where codes of fixed length sort out those too far apart.
3. Only vectors with such a partner are fetched, and their cosines are computed in double precision.

The substring length follows the logarithm of the number of vectors, so buckets stay small, and
the number of tables follows from the recall wanted at the threshold. How often the bits of two
vectors at the threshold differ is measured on the sample, as it depends on the vectors: where they
share a common direction, the rest of them, which the codes describe, differs more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.components import connected_components
from feedwright.llm.grouped import block_units, map_units
from feedwright.llm.storage import durable

SAMPLE_ROWS = 10_000  # distinct vectors that the rotations are learned from
PAIRS = 10_000  # made from the sample to measure how codes differ
ITERATIONS = 30
RECALL = 0.98
VECTORS_PER_BLOCK = 2000
CODE_BITS = 256
ROW_COST = 128  # comparisons of codes that take as long as dealing a vector to a table
ROWS_AT_ONCE = 128  # small buckets are compared together
CELLS_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class HammingTables:
    """Mean, rotations and shape of the tables; ``slack`` bits of two near vectors' codes may differ."""

    mean: np.ndarray
    rotations: np.ndarray  # dimension x bits
    tables: int
    bits_per_table: int
    slack: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of each vector in each table, and its code as bytes."""
        bits = (unit(vectors) - self.mean) @ self.rotations > 0
        place = 1 << np.arange(self.bits_per_table, dtype=np.int64)
        keyed = bits[:, : self.tables * self.bits_per_table].reshape(len(vectors), self.tables, self.bits_per_table)
        return (keyed @ place).astype(np.int32), np.packbits(bits[:, :CODE_BITS], axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that tiny and huge numbers keep their direction."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_tables(sample: np.ndarray, rows: int, cosine: float, recall: float = RECALL) -> HammingTables:
    """Learn rotations on ``sample`` for a table of ``rows`` vectors."""
    sample = unit(sample)
    mean = sample.mean(0)
    random = np.random.default_rng(41)
    rotations = _rotations(sample - mean, CODE_BITS, random)
    pairs = np.resize(sample, (PAIRS, sample.shape[1]))
    turned = _turned(pairs, cosine, random)
    differ = (((pairs - mean) @ rotations > 0) != ((turned - mean) @ rotations > 0)).sum(1)
    flip = math.acos(cosine) / math.pi  # of vectors without a common direction
    most = min(28, max(8, int(math.log2(max(rows, 2))) - 5))
    choices = [(_tables_needed(differ, flip, bits, recall, rows), bits) for bits in range(most + 1)]
    tables, bits = min(choices, key=lambda c: c[0] * (ROW_COST + rows / 2 ** c[1]))
    if tables * bits > CODE_BITS:
        more = _rotations(sample - mean, tables * bits - CODE_BITS, random)
        rotations = np.concatenate((rotations, more), 1)
    spread = 6 * max(differ.std(), math.sqrt(CODE_BITS * flip * (1 - flip)))
    slack = min(CODE_BITS, math.ceil(max(differ.mean(), CODE_BITS * flip) + spread))
    return HammingTables(mean, rotations, tables, bits, slack)


def _rotations(centred: np.ndarray, bits: int, random: np.random.Generator) -> np.ndarray:
    """Directions whose signs are the bits of a code, learned in blocks of one rotation each."""
    dim = centred.shape[1]
    blocks = []
    for _ in range(math.ceil(bits / dim)):
        rotation, _ = np.linalg.qr(random.standard_normal((dim, dim)))
        for _ in range(ITERATIONS):
            signs = np.where(centred @ rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ signs)
            rotation = left @ right
        blocks.append(rotation)
    return np.concatenate(blocks, 1)[:, :bits]


def _turned(vectors: np.ndarray, cosine: float, random: np.random.Generator) -> np.ndarray:
    """Each unit vector turned in a random direction until its cosine with the old one is ``cosine``."""
    if vectors.shape[1] == 1:
        return vectors
    aside = random.standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(aside)


def _tables_needed(differ: np.ndarray, flip: float, bits: int, recall: float, rows: int) -> int:
    """Tables in which a share ``recall`` of pairs agrees on a key, given how many code bits differ.

    Pairs aren't alike: those whose codes differ more need more tables, so each counts on its own.
    The search ends where comparing all ``rows`` with each other, a single table without bits, is cheaper.
    """
    same = np.ones(len(differ))
    for i in range(bits):
        same *= np.maximum(CODE_BITS - differ - i, 0) / (CODE_BITS - i)
    same = np.minimum(same, (1 - flip) ** bits)
    low, high = 0, 1
    while np.mean((1 - same) ** high) > 1 - recall and high <= rows + ROW_COST:
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if np.mean((1 - same) ** middle) > 1 - recall else (low, middle)
    return high


def near_vectors(df: DataFrame, id_col: str, vector_col: str, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returns ``id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable over links) and ``kept``. Vectors that are NULL, zero, empty or hold NULL or
    non-finite numbers are linked with nothing; shorter vectors count as padded with zeros. Rows
    with equal vectors are linked with each other and compared with others once for all.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.withColumn("vector", F.when(_usable(F.col("vector")), F.col("vector")))
    distinct = durable(
        rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    )
    count, dim = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if count:
        sample = distinct.orderBy(F.xxhash64("first"), "first").limit(SAMPLE_ROWS).select("vector").collect()
        tables = learn_tables(_matrix([r[0] for r in sample], dim), count, cosine)
        found = durable(_linked(distinct, tables, dim, cosine))
    else:
        found = distinct.sparkSession.createDataFrame([], "first long, links long, near long")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("first", "near")).withColumnRenamed("id", "first")
    named = distinct.join(links, "first", "left").join(roots, "first", "left")
    return (
        rows.join(named, "vector", "left")
        .select(
            "id",
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("root", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return finite & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: list[list[float]], dim: int) -> np.ndarray:
    return np.array([v + [0.0] * (dim - len(v)) for v in vectors], np.float64).reshape(-1, dim)


def _linked(distinct: DataFrame, tables: HammingTables, dim: int, cosine: float) -> DataFrame:
    """For each distinct vector its links in each bucket, and the root of its part of the bucket."""
    shared = distinct.sparkSession.sparkContext.broadcast(tables)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, codes = shared.value.encode(_matrix(batch.column(1).to_pylist(), dim))
                arrays = [pa.array(list(keys), pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["first", "keys", "code"])

    coded = durable(distinct.select("first", "vector").mapInArrow(encode, "first long, keys array<int>, code binary"))
    buckets = coded.select("first", "code", F.posexplode("keys").alias("place", "key")).withColumn(
        "bucket", F.xxhash64("place", "key")
    )
    buckets = block_units(buckets.drop("key"), "bucket", "first", F.lit(1), VECTORS_PER_BLOCK)

    def partnered(rows: pa.Table) -> pa.Table:
        hit = np.zeros(len(rows), bool)
        for start, near in _near_codes(rows, shared.value.slack):
            hit[start : start + len(near)] |= near.any(1)
            hit |= near.any(0)
        return rows.filter(pa.array(hit))

    kept = buckets.select("unit", "first", "code", "place", "block", "alone")
    schema = "unit long, first long, code binary, place int, block int, alone boolean"
    kept = map_units(kept, "unit", partnered, schema, ROWS_AT_ONCE)

    def rerank(rows: pa.Table) -> pa.Table:
        ids, copies = rows["first"].to_numpy(), rows["copies"].to_numpy()
        vectors = unit(_matrix(rows["vector"].to_pylist(), dim))
        keys, place = np.array(rows["keys"].to_pylist(), np.int32), rows["place"].to_numpy()
        root = ids.copy()
        near = np.zeros((len(ids), len(ids)), bool)
        for start, codes in _near_codes(rows, shared.value.slack, keys.shape[1]):
            part = slice(start, start + len(codes))
            near[part] = codes & (vectors[part] @ vectors.T >= cosine)
            # A pair counts only in the first table that it shares, so no pair counts twice.
            a, b = np.nonzero(near[part])
            near[a + start, b] = (keys[a + start] == keys[b]).argmax(1) == place[b]
        near |= near.T
        links = near @ copies
        while True:  # every vector takes the smallest root among its neighbours until none changes
            lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(1))
            if (lower == root).all():
                break
            root = lower
        found = links > 0
        return pa.table({"first": ids[found], "links": links[found], "near": root[found]})

    vectors = distinct.select("first", "vector", "copies").join(coded.select("first", "keys"), "first")
    return map_units(kept.join(vectors, "first"), "unit", rerank, "first long, links long, near long", ROWS_AT_ONCE)


def _near_codes(rows: pa.Table, slack: int, width: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs within a unit whose codes are near, as boolean rows from a start on, upper triangle only.

    At most ``CELLS_AT_ONCE`` numbers are held at a time when a pair takes ``width`` of them.
    """
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
    unit, block, alone = (rows[name].to_numpy() for name in ("unit", "block", "alone"))
    step = max(1, CELLS_AT_ONCE // (len(codes) * max(width, codes.shape[1])))
    for start in range(0, len(codes), step):
        part = slice(start, start + step)
        near = np.bitwise_count(codes[part, None, :] ^ codes[None, :, :]).sum(2, dtype=np.uint16) <= slack
        near &= unit[part, None] == unit[None, :]
        near &= (block[part, None] != block[None, :]) | (alone[part, None] & alone[None, :])
        near &= np.arange(len(codes))[None, :] > np.arange(len(codes))[part, None]
        yield start, near
