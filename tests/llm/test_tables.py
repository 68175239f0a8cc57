"""Sharding, mixing, scoring, vectors and components on small invented tables."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import context_tree, embedding_dedup, mixing, ordering, sharding
from feedwright.llm.components import connected_components

SOURCES = ["a"] * 60 + ["b"] * 25 + [None] * 10 + ["c"] * 5


def rows(spark, sources=SOURCES):
    data = [(i, s, f"{'w ' * (i % 7)}", i) for i, s in enumerate(sources)]
    return spark.createDataFrame(data, "doc_id long, source string, text string, size int")


@pytest.fixture(params=[5, 1000])
def slice_rows(request, monkeypatch):
    """Running totals within one slice, and across many."""
    monkeypatch.setattr(ordering.slices_for, "__defaults__", (request.param,))


def test_shards_share_rows_and_sources(spark, slice_rows):
    found = sharding.interleaved_shards(rows(spark), "doc_id", "source", 4, {"source": F.col("source")}).collect()
    assert sorted(r["id"] for r in found) == list(range(100))
    for shard in range(4):
        mine = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(25))
        share = Counter(r["source"] for r in mine)
        assert abs(share["a"] - 15) <= 1 and abs(share["b"] - 6.25) <= 1.25


def test_more_shards_than_rows(spark):
    found = sharding.interleaved_shards(rows(spark, ["a", None, "a"]), "doc_id", "source", 16).collect()
    assert sorted(r["slot"] for r in found) == [0, 0, 0]
    assert len({r["shard"] for r in found}) == 3


def test_mix_meets_targets(spark, slice_rows):
    found = mixing.fair_queue_mix(rows(spark), "doc_id", "source", mixing.word_count(F.col("text"))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["size"] == r["id"] % 7 and 0 <= r["times"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
    assert len(found) == 100 and all(r["source_size"] == sizes[r["source"]] for r in found)
    # Weights 5, 2, 1, 5 for a, b, c, NULL; c and NULL reach three times their size, or their share.
    capped, order = {}, {"a": 5, "b": 2, "c": 1, None: 5}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = {s: left * w / sum(w for s, w in order.items() if s not in capped) for s, w in order.items() if s not in capped}
        over = {s: 3 * sizes[s] for s, t in free.items() if t > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    for source, wanted in (free | capped).items():
        assert target[source] == pytest.approx(wanted)
        assert abs(taken[source] - wanted) <= 12


def test_mix_without_words(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", " ")], "doc_id long, source string, text string")
    found = mixing.fair_queue_mix(df, "doc_id", "source", mixing.word_count(F.col("text"))).collect()
    assert [r["times"] for r in found] == [0, 0]
    assert mixing.fair_queue_mix(df.limit(0), "doc_id", "source", F.lit(1)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (201, 202), (202, 203), (203, 201)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    wanted = {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 140)} | {202: 201, 203: 201}
    assert found == wanted


def vectors(count=300, dim=16):
    random = np.random.default_rng(5)
    base = random.standard_normal((count, dim))
    near = base[:60] + 0.15 * random.standard_normal((60, dim))
    return [v.tolist() for v in np.concatenate((base, near, base[:20], 2 * base[:5]))]


def test_vectors_against_all_pairs(spark):
    good = vectors()
    odd = [None, [], [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] * 16]
    data = [(i, v, "x") for i, v in enumerate([*odd, *good])]
    found = embedding_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, id string"), "vec_id", "embedding")
    found = {r["id"]: r for r in found.collect()}
    assert len(found) == len(data)
    unit = np.array(good) / np.linalg.norm(good, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = sum(found[i + len(odd)]["n_links"] for i in range(len(good)))
    assert 0.95 * (near.sum() - len(good)) <= links <= near.sum() - len(good)
    for i in range(len(odd)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    for i in range(20):  # exact copies are always linked
        assert found[len(odd) + 360 + i]["component_id"] == found[len(odd) + i]["component_id"]


@pytest.mark.parametrize("common", [0.0, 0.5, 0.7])
def test_tables_find_near_vectors_that_share_a_direction(common):
    random = np.random.default_rng(3)
    every = math.sqrt(1 - common) * embedding_dedup.unit(random.standard_normal((6000, 64)))
    every[:, 0] += math.sqrt(common)
    one = embedding_dedup.unit(every[4000:])
    aside = random.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = 0.9 * one + math.sqrt(1 - 0.9**2) * embedding_dedup.unit(aside)
    tables = embedding_dedup.learn_tables(every[:4000], 1_000_000, 0.9)
    (keys, codes), (other_keys, other_codes) = tables.encode(one), tables.encode(other)
    near = np.bitwise_count(codes ^ other_codes).sum(1) <= tables.slack
    assert np.mean((keys == other_keys).any(1) & near) >= 0.95


TEXTS = [None, "", "The cat sat on the mat", "the cat sat on the hat", "a dog\tsat", "The cat", "cat cat cat zebra"] * 3


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "MAX_WORDS", 8)  # most words are joined, not looked up
    df = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    train = df.where("doc_id < 6")
    model = context_tree.train(train, "text")
    tokens = [(t or "").encode().lower().split() + [None] for t in TEXTS]
    counts = Counter(t for own in tokens[:6] for t in own)
    total, distinct = sum(counts.values()), len(counts)
    found = context_tree.score_texts(df, "doc_id", "text", model).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        own = tokens[r["id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] < 0
    seen, unseen = (next(r["bits_per_byte"] for r in found if r["id"] == i) for i in (2, 6))
    assert seen < unseen


def test_next_byte_probabilities_add_up_to_one(spark):
    df = spark.createDataFrame([("abracadabra",), ("abra",)], "text string")
    model = context_tree.train(df, "text")
    for context in (b"??abra", b"zzzzzz"):
        grams = [(int.from_bytes(context + bytes([b]), "big"), 0, True) for b in range(256)]
        asked = spark.createDataFrame(grams, "gram long, n long, asked boolean")
        scores = context_tree.gram_scores(model.grams.withColumn("asked", F.lit(False)).union(asked), model.short)
        assert sum(10.0 ** r["score"] for r in scores.collect()) == pytest.approx(1, abs=1e-4)


def tree_scores(training, texts):
    """log10 probability of each text, by plain recursion over the trees of all contexts."""
    def symbols(text):
        data = bytes([0xFE]) * 6 + (text or "").encode().lower() + bytes([0xFF])
        return [(data[at - 6 : at], f"{data[at]:08b}") for at in range(6, len(data))]

    counts = Counter()
    for context, bits in (s for t in training for s in symbols(t)):
        counts.update((context[6 - d :], bits[: i + 1]) for d in range(7) for i in range(8))
    longer = {}
    for context, bits in counts:
        if context:
            longer.setdefault((context[1:], bits[:-1]), set()).add(context)

    @cache
    def own(context, prefix):
        zeros, ones = (counts[context, prefix + b] for b in "01")
        return sum(math.lgamma(k + 0.5) for k in (zeros, ones)) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(context, prefix):
        if len(context) == 6:
            return own(context, prefix)
        refined = sum(weighted(c, prefix) for c in longer[context, prefix])
        return np.logaddexp(own(context, prefix), refined) - math.log(2)

    def probability(context, prefix, bit):
        mixed, left, last = 0.0, 1.0, 0.5
        for d in range(7):
            node = context[6 - d :], prefix
            seen = [counts[node[0], prefix + b] for b in "01"]
            if not sum(seen):
                break
            last = (seen[int(bit)] + 0.5) / (sum(seen) + 1)
            stop = math.exp(own(*node) - math.log(2) - weighted(*node))
            mixed, left = mixed + left * stop * last, left * (1 - stop)
        return mixed + left * last

    return [sum(math.log10(probability(c, bits[:i], bits[i])) for c, bits in symbols(t) for i in range(8)) for t in texts]


@pytest.mark.parametrize("held", [0, 20, 1_000_000])
def test_all_contexts_count_however_few_are_held(spark, monkeypatch, held):
    monkeypatch.setattr(context_tree, "MAX_GRAMS", held)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = context_tree.train(df.where("doc_id < 6"), "text")
    found = dict(context_tree.score_texts(df, "doc_id", "text", model).select("id", "score").collect())
    assert [found[i] for i in range(len(TEXTS))] == pytest.approx(tree_scores(TEXTS[:6], TEXTS), rel=1e-5)


def test_empty_tables(spark):
    df = rows(spark).limit(0)
    assert sharding.interleaved_shards(df, "doc_id", "source", 4).count() == 0
    assert context_tree.score_texts(df, "doc_id", "text", context_tree.train(df, "text")).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_vectors(none, "vec_id", "embedding").count() == 0


def test_long_texts_score_the_same_piece_by_piece(spark, monkeypatch):
    texts = ["one two three " * 40, None, "w" * 500 + " été one", "two", " \t ", "three  two one " * 60]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = []
    for size in (1 << 20, 64):
        monkeypatch.setattr(context_tree, "BYTES_AT_ONCE", size)
        model = context_tree.train(df.where("id != 5"), "text")
        found.append(context_tree.score_texts(df, "id", "text", model).orderBy("id").collect())
    for whole, pieces in zip(*found):
        assert list(whole) == pytest.approx(list(pieces), abs=1e-6)
        assert whole["n_tokens"] == len((texts[whole["id"]] or "").encode().split()) + 1
