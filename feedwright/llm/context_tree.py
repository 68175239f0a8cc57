"""Score texts with context-tree weighting over bytes.

Every byte is predicted bit by bit. For each prefix of bits there is a tree of contexts, the last
0 to ``DEPTH`` bytes, and each context keeps a Krichevsky-Trofimov estimate of the next bit. The
weighting mixes the estimates of all depths: a context's own estimate weighs as much as it
explained the training texts better than the contexts that refine it. Where a context never
occurred, the longest one that did predicts.

Spark counts the n-grams and words of all training texts, and every context counts. Contexts that
share their last ``SHORT + 1`` bytes form a part of the trees that one task weighs; only the contexts
of up to ``SHORT`` bytes, whose number is bounded, are weighed in one place. Scoring tasks hold the
scores of the ``MAX_GRAMS`` most frequent n-grams and the words that make up at least one in
``MAX_WORDS`` tokens; all others are joined exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import slices_by_size
from feedwright.llm.grouped import map_units
from feedwright.llm.shingles import hashed_words
from feedwright.llm.storage import durable

DEPTH = 6
SHORT = 2
MAX_GRAMS = 2_000_000
GRAMS_AT_ONCE = 100_000  # small parts of the trees are weighed together
SMALL_COUNTS = 4096
MAX_WORDS = 2_000_000
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
WORD, GRAM = 0, 1
END_TOKEN = 0
HELD_COUNTS = 1_000_000
CACHE_BITS = 21
BYTES_AT_ONCE = 1 << 19
SEPARATOR = re.compile(rb"[\x09-\x0d\x20\xfe\xff]")


@dataclass(frozen=True)
class Lookup:
    """Sorted keys and their values."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each key, and which keys there are."""
        if not len(self.keys):
            return np.zeros(len(keys), self.values.dtype), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[at], self.keys[at] == keys


@dataclass(frozen=True)
class TrainedModel:
    """Counts of all training tokens and n-grams, and the bounded tables that scoring tasks hold."""

    vocabulary: DataFrame  # word (hash), n
    train_tokens: int
    distinct_tokens: int
    grams: DataFrame  # gram, n
    short: Broadcast  # state of the mixture at the nodes of short contexts
    tables: Broadcast  # scores of frequent n-grams, and frequent words


def _framed(texts: list[str]) -> tuple[bytes, np.ndarray]:
    """All texts in one run of bytes, each behind ``DEPTH`` start bytes and before an end byte."""
    parts = [bytes([START]) * DEPTH + t.encode("utf-8", "replace").lower() + bytes([END]) for t in texts]
    return b"".join(parts), np.cumsum([0, *(len(p) for p in parts)])


def _grams(data: bytes) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it, the byte itself lowest."""
    padded = bytes(7 - DEPTH) + data
    count = len(data) - DEPTH
    words = np.ndarray((count,), ">u8", padded, strides=(1,))
    return words.astype(np.uint64) & np.uint64((1 << 8 * (DEPTH + 1)) - 1)


def _pieces(data: bytes) -> Iterator[tuple[int, int]]:
    """Stretches of the framed texts of about ``BYTES_AT_ONCE`` bytes, none of which ends inside a word."""
    start = 0
    while start < len(data):
        border = SEPARATOR.search(data, start + BYTES_AT_ONCE)
        end = border.start() if border else len(data)
        yield start, end
        start = end


def _grams_between(data: bytes, start: int, end: int) -> np.ndarray:
    """The n-grams that end in a stretch; the very first bytes have none."""
    return _grams(data[max(0, start - DEPTH) : end])


def _text_grams(grams: np.ndarray) -> np.ndarray:
    return grams[(grams & np.uint64(0xFF)) != START]


def train(df: DataFrame, text_col: str) -> TrainedModel:
    """Learn from every row; NULL texts count as empty ones."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], GRAM: []}
        for batch in slices_by_size(batches, 0, BYTES_AT_ONCE):
            data, _ = _framed(batch.column(0).to_pylist())
            held[WORD].append((np.array([END_TOKEN], np.uint64), np.array([batch.num_rows])))
            for start, end in _pieces(data):
                words, grams = hashed_words(data[start:end])[0], _text_grams(_grams_between(data, start, end))
                for kind, found in ((WORD, words), (GRAM, grams)):
                    held[kind].append(np.unique(found, return_counts=True))
                    if sum(len(k) for k, _ in held[kind]) > HELD_COUNTS:
                        held[kind] = [_summed(held[kind])]
                        if len(held[kind][0][0]) > HELD_COUNTS // 2:
                            yield from _counted(kind, held[kind])
                            held[kind] = []
        for kind, parts in held.items():
            yield from _counted(kind, parts)

    texts = df.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = durable(
        texts.mapInArrow(work, "kind int, item long, n long").groupBy("kind", "item").agg(F.sum("n").alias("n"))
    )
    vocabulary = counts.where(F.col("kind") == WORD).select(F.col("item").alias("word"), "n")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    grams = counts.where(F.col("kind") == GRAM).select(F.col("item").alias("gram"), "n")
    context = df.sparkSession.sparkContext
    short = context.broadcast(_short_contexts(grams))
    tables = {"grams": _frequent_grams(grams, short), "words": _frequent_words(vocabulary, tokens)}
    return TrainedModel(vocabulary, tokens, distinct, grams, short, context.broadcast(tables))


def _summed(parts: list) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _counted(kind: int, parts: list) -> Iterator[pa.RecordBatch]:
    if parts:
        keys, n = _summed(parts)
        kinds = pa.array(np.full(len(keys), kind, np.int32))
        yield pa.RecordBatch.from_arrays([kinds, pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "item", "n"])


def _frequent_grams(grams: DataFrame, short: Broadcast) -> Lookup:
    """Scores of the most frequent n-grams, at most ``MAX_GRAMS``."""
    sized = grams.withColumn("size", F.floor(4 * F.log2("n")))
    asked = F.col("size") >= _least_size(sized, MAX_GRAMS)
    rows = gram_scores(sized.select("gram", "n", asked.alias("asked")), short).toArrow()
    keys = rows["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Lookup(keys[order], rows["score"].to_numpy()[order])


def _least_size(df: DataFrame, most: int) -> int:
    """The smallest ``size`` from which on ``df`` has at most ``most`` rows."""
    total = 0
    for size, count in sorted(df.groupBy("size").count().collect(), reverse=True):
        total += count
        if total > most:
            return size + 1
    return 0


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln gamma(x) for x >= 0.5, by Stirling's series at x + 8."""
    z = x + 8
    product = np.prod([x + i for i in range(8)], axis=0)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(product)


_WHOLE = log_gamma(np.arange(SMALL_COUNTS) + 1.0)
_HALF = log_gamma(np.arange(SMALL_COUNTS) + 0.5)


def _log_gamma_of_counts(n: np.ndarray, table: np.ndarray, plus: float) -> np.ndarray:
    """ln gamma(n + plus), from ``table`` for small counts."""
    result = table[np.minimum(n, SMALL_COUNTS - 1).astype(np.int64)]
    large = np.flatnonzero(n >= SMALL_COUNTS)
    result[large] = log_gamma(n[large] + plus)
    return result


@dataclass(frozen=True)
class Level:
    """The nodes of one depth: contexts, from the last byte back, behind a 1 and the first bits of the byte."""

    nodes: np.ndarray
    held: np.ndarray  # whether the node occurred in training
    estimate: np.ndarray  # of the next bit being 1
    stop: np.ndarray  # weight of the node's own estimate against those of longer contexts
    below: np.ndarray  # node of this depth for each node of the next, or for each n-gram


def _weigh(
    grams: np.ndarray, n: np.ndarray, i: int, depths: range, refined: Lookup | None = None
) -> tuple[np.ndarray, list[Level], np.ndarray, np.ndarray]:
    """Weigh the contexts of ``depths`` for bit ``i``, from the longest up.

    Returns an order of the n-grams in which all nodes are runs, the levels from the shortest
    context on, and for each node of the first level its parent and ln of its weighted probability.
    ``refined`` holds the sums of that over the nodes below the last level. N-grams with a count of
    0 change nothing for the others.
    """
    rest, width = np.uint64(8 - i), np.uint64(8 * depths[-1])
    byte = grams & np.uint64(0xFF)
    context = (grams >> np.uint64(8)).byteswap() >> (np.uint64(64) - width)
    prefix = (byte + np.uint64(256)) >> rest
    nodes = (prefix << width) | context
    order = np.argsort(nodes)
    nodes, n = nodes[order], n[order]
    ones = n * ((byte[order] >> (rest - np.uint64(1))) & np.uint64(1))
    levels, weighted = [], None
    for _ in depths:
        new = np.concatenate(([True], nodes[1:] != nodes[:-1]))
        start = np.flatnonzero(new)
        nodes, n, ones = nodes[start], np.add.reduceat(n, start), np.add.reduceat(ones, start)
        own = _log_gamma_of_counts(n - ones, _HALF, 0.5) + _log_gamma_of_counts(ones, _HALF, 0.5)
        own -= _log_gamma_of_counts(n, _WHOLE, 1.0) + math.log(math.pi)
        if weighted is not None:
            longer = np.add.reduceat(weighted, start)
        else:
            longer = own if refined is None else refined.find(nodes)[0]
        weighted = np.logaddexp(own, longer) - math.log(2)
        stop = np.exp(own - math.log(2) - weighted)
        levels.append(Level(nodes, n > 0, (ones + 0.5) / (n + 1), stop, np.cumsum(new) - 1))
        nodes = nodes >> np.uint64(8)
    return order, levels[::-1], nodes, weighted


def _mixed(level: Level, state: np.ndarray) -> np.ndarray:
    """Mix a level's estimates into the state of the nodes above.

    A state is the mixture so far, the weight left for longer contexts, and the probability that
    the next bit is 1 if no longer context occurred.
    """
    so_far, left, ones = state
    share = left * level.stop
    so_far, left = so_far + share * level.estimate, left - share
    return np.stack((so_far, left, np.where(level.held, so_far + left * level.estimate, ones)))


def _short_contexts(grams: DataFrame) -> Lookup:
    """The state of the mixture at all nodes with contexts of up to ``SHORT`` bytes."""

    def work(rows: pa.Table) -> pa.Table:
        nodes, sums = [], []
        for i in range(8):
            _, _, parents, weighted = _weigh(*_gram_counts(rows), i, range(SHORT + 1, DEPTH + 1))
            start = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
            nodes.append(parents[start].view(np.int64))
            sums.append(np.add.reduceat(weighted, start))
        return pa.table({"node": np.concatenate(nodes), "weighted": np.concatenate(sums)})

    parts = map_units(grams.withColumn("part", _part()), "part", work, "node long, weighted double", GRAMS_AT_ONCE)
    rows = parts.groupBy("node").agg(F.sum("weighted").alias("weighted")).orderBy("node").toArrow()
    refined = Lookup(rows["node"].to_numpy().view(np.uint64), rows["weighted"].to_numpy())
    shorter = F.col("gram").bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    counts = _gram_counts(grams.groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n")).toArrow())
    nodes, states = [np.empty(0, np.uint64)], [np.empty((3, 0))]
    for i in range(8 if len(counts[0]) else 0):
        _, levels, root, _ = _weigh(*counts, i, range(SHORT + 1), refined)
        state = np.repeat([[0.0], [1.0], [0.5]], len(root), 1)
        for level in levels:
            state = _mixed(level, state)
            nodes.append(level.nodes)
            states.append(state)
            state = state[:, level.below]
    every = np.concatenate(nodes)
    order = np.argsort(every)
    return Lookup(every[order], np.concatenate(states, 1).T[order])


def _part() -> Column:
    """The last bytes of an n-gram's context, which all contexts that are weighed together share."""
    return F.shiftrightunsigned("gram", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)


def _gram_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy().astype(np.float64)


def gram_scores(grams: DataFrame, short: Broadcast) -> DataFrame:
    """log10 probability of the last byte of each n-gram that is ``asked`` for, after the others.

    ``grams`` holds ``gram``, ``n`` and ``asked``: all n-grams of the training texts with their
    counts, and with a count of 0 any others to score.
    """

    def work(rows: pa.Table) -> pa.Table:
        keys, n = _gram_counts(rows)
        asked = rows["asked"].to_numpy()
        total = np.zeros(len(keys))
        for i in range(8 if asked.any() else 0):
            order, levels, parents, _ = _weigh(keys, n, i, range(SHORT + 1, DEPTH + 1))
            state = _states(short.value, parents)
            for level in levels:
                state = _mixed(level, state)[:, level.below]
            bit = (keys[order] >> np.uint64(7 - i)) & np.uint64(1)
            total[order] += np.log10(np.where(bit, state[2], 1 - state[2]))
        return pa.table({"gram": keys[asked].view(np.int64), "score": total[asked].astype(np.float32)})

    return map_units(grams.withColumn("part", _part()), "part", work, "gram long, score float", GRAMS_AT_ONCE)


def _states(short: Lookup, nodes: np.ndarray) -> np.ndarray:
    """The state at each node, or at the longest context above it that occurred."""
    states = np.repeat([[0.0], [1.0], [0.5]], len(nodes), 1)
    open_ = np.arange(len(nodes))
    for depth in range(SHORT, -1, -1):
        if len(short.keys):
            value, found = short.find(nodes[open_] >> np.uint64(8 * (SHORT - depth)))
            states[:, open_[found]] = value[found].T
            open_ = open_[~found]
    return states


def _frequent_words(vocabulary: DataFrame, tokens: int) -> Lookup:
    """Counts of the words that are at least one in ``MAX_WORDS`` tokens, so at most that many."""
    rows = vocabulary.where(F.col("n") * MAX_WORDS >= tokens).toArrow()
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Lookup(words[order], rows["n"].to_numpy()[order])


class ByteScorer:
    """log10 probability of each byte after its context; recent results are kept by n-gram."""

    def __init__(self, grams: Lookup) -> None:
        self.grams = grams
        self.seen = np.full(1 << CACHE_BITS, np.iinfo(np.uint64).max, np.uint64)
        self.known = np.zeros(1 << CACHE_BITS, np.float32)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """The score of each n-gram, NaN for those that the table doesn't hold."""
        slot = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        result = self.known[slot]
        missing = np.flatnonzero(self.seen[slot] != grams)
        if len(missing):
            new, place = np.unique(grams[missing], return_inverse=True)
            value, found = self.grams.find(new)
            scores = np.where(found, value, np.float32(np.nan))
            result[missing] = scores[place]
            at = np.empty(len(new), np.int64)
            at[place] = slot[missing]
            self.seen[at], self.known[at] = new, scores
            # Where two new n-grams share a slot, both assignments end with the same one of them.
        return result


def _lists(text: np.ndarray, items: np.ndarray, texts: int) -> pa.ListArray:
    """The items of each text, given the text of each item."""
    order = np.argsort(text, kind="stable")
    cuts = np.cumsum([0, *np.bincount(text, minlength=texts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(items[order].view(np.int64)))


def score_texts(df: DataFrame, id_col: str, text_col: str, model: TrainedModel) -> DataFrame:
    """Score every text; NULL counts as empty, and repeated ids are separate rows.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (those in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed token frequencies),
    ``score`` (log10 probability of the bytes and the end) and ``bits_per_byte``, the code length.
    """
    tables = model.tables

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(tables)
        words = tables.value["words"]
        for batch in slices_by_size(batches, 1, BYTES_AT_ONCE):
            rows = batch.num_rows
            data, starts = _framed(batch.column(1).to_pylist())
            tokens, known, sums, score = np.zeros(rows, np.int64), np.zeros(rows, np.int64), np.zeros(rows), np.zeros(rows)
            rare: dict[int, list] = {WORD: [], GRAM: []}

            def add_words(hashes: np.ndarray, text: np.ndarray) -> None:
                distinct, place = np.unique(hashes, return_inverse=True)
                count, found = words.find(distinct)
                logs = np.where(found, np.log10(np.maximum(count, 1) + 0.5), 0)
                tokens[:] += np.bincount(text, minlength=rows)
                sums[:] += np.bincount(text, logs[place], rows)
                known[:] += np.bincount(text, found[place], rows).astype(np.int64)
                rare[WORD].append((text[~found[place]], hashes[~found[place]]))

            add_words(np.full(rows, END_TOKEN, np.uint64), np.arange(rows))
            for start, end in _pieces(data):
                grams = _grams_between(data, start, end)
                first = end - len(grams)
                scores = np.where((grams & np.uint64(0xFF)) != START, scorer.score(grams), 0)
                open_ = np.flatnonzero(np.isnan(scores))
                scores[open_] = 0
                rare[GRAM].append((np.searchsorted(starts, open_ + first, "right") - 1, grams[open_]))
                upto = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
                score += np.diff(upto[np.clip(starts - first, 0, len(grams))])
                hashes, at = hashed_words(data[start:end])
                add_words(hashes, np.searchsorted(starts, at + start, "right") - 1)
            columns = [batch.column(0), tokens, known, sums, score, np.diff(starts) - DEPTH]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            rest = [_lists(*map(np.concatenate, zip(*rare[kind])), rows) for kind in (WORD, GRAM)]
            yield pa.RecordBatch.from_arrays([*arrays, *rest], names)

    names = ["id", "n_tokens", "known", "sums", "score", "n_bytes", "rest", "grams"]
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = durable(
        rows.mapInArrow(
            work,
            f"id {kind}, n_tokens long, known long, sums double, score double, n_bytes long, rest array<long>, grams array<long>",
        )
    ).withColumn("row", F.monotonically_increasing_id())  # stable, as the rows are stored by now
    n = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("rest").alias("word"))
    rare = rare.join(model.vocabulary, "word", "left").groupBy("row").agg(
        F.sum(F.log10(n + 0.5)).alias("rare_sums"), F.count("n").alias("rare_known")
    )
    grams = scored.select("row", F.explode("grams").alias("gram"))
    asked = grams.select("gram").distinct().select("gram", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    scores = gram_scores(model.grams.withColumn("asked", F.lit(False)).unionByName(asked), model.short)
    rare_scores = grams.join(scores, "gram").groupBy("row").agg(F.sum("score").alias("rare_score"))
    score = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    share = math.log10(model.train_tokens + 0.5 * (model.distinct_tokens + 1))
    return scored.join(rare, "row", "left").join(rare_scores, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("sums") + F.coalesce("rare_sums", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


@lru_cache(maxsize=1)
def _scorer(tables: Broadcast) -> ByteScorer:
    return ByteScorer(tables.value["grams"])
