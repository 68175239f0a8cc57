"""Web archives, periodic runs and hard negatives against plain versions on small invented rows."""

import datetime as dt
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwright.llm import hard_negatives, periodic_runs, web_archives
from feedwright.llm.number_transform import squared_distances
from feedwright.session import fresh_path

FETCHED = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
# A payload that looks like an archive itself: whole records, starts of records and lengths.
TRAP = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3 + "WARC/1.0\r\nContent-Length: 999999\r\n\r\nWARC/1.1\r\n"


def archived(spark, pages, **options):
    path = fresh_path(spark, "test-archives")
    df = spark.createDataFrame(pages, "page long, url string, html string, payload string").repartition(2)
    web_archives.write_archives(df, "page", "url", "html", path, FETCHED, **options)
    return path


@pytest.mark.parametrize("range_bytes", [64, 700, 1 << 24])
def test_archives_round_trip_with_record_starts_in_payloads(spark, range_bytes):
    texts = ["<p>é</p>", TRAP, None, "", TRAP, "x" * 5000, "<p>é</p>", "\r\n\r\n", TRAP[:40]]
    pages = [(i, None if i == 3 else f"http://a/{i}\r\nX: 1", t, "clash") for i, t in enumerate(texts)]
    found = web_archives.read_archives(spark, archived(spark, pages), range_bytes=range_bytes).collect()
    assert sorted(r["record_id"] for r in found) == [f"urn:record:{i}" for i in range(len(texts))]
    for r in found:
        i = int(r["record_id"].split(":")[-1])
        newest = max(k for k, t in enumerate(texts) if (t or "") == (texts[i] or ""))
        assert r["payload_bytes"] == len((texts[i] or "").encode())
        assert r["target_uri"] == (None if i == 3 else f"http://a/{i}%0D%0AX: 1")
        if newest == i:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) == ("response", None, texts[i] or "")
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"urn:record:{newest}", None)


def test_small_payloads_are_written_in_full(spark):
    path = archived(spark, [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abc", ""), (4, "u", "abc", "")], least_bytes=3)
    found = {r["record_id"][-1]: r["record_type"] for r in web_archives.read_archives(spark, path).collect()}
    assert found == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_empty_and_cut_off_archives(spark):
    assert web_archives.read_archives(spark, archived(spark, [])).collect() == []
    path = fresh_path(spark, "cut-archive")
    record = "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\ntoo short"
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(path)
    with pytest.raises(ValueError, match="cut off"):
        web_archives.read_archives(spark, path)


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[start : end + q]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if end > start and len(stretch) >= max(6, 4 * q) and not shorter:
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcde"[: rng.choice((1, 2, 3, 5))]) for _ in range(rng.randrange(120))]
        if len(words) > 8:
            at, period = rng.randrange(len(words)), rng.randrange(1, 30)
            words = [w if i < at else words[at + (i - at) % period if at + period <= len(words) else i] for i, w in enumerate(words)]
        yield " ".join(words)


def test_periodic_runs_equal_a_plain_search(spark):
    texts = [*repeating_texts(600, 5), None, "", " \t ", "A a " * 4, "  x" * 9, "a\x0bb\r\n" * 5]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "key int, text string, runs string")
    found = periodic_runs.find_periodic_runs(df, "key", "text").collect()
    assert sorted(r["id"] for r in found) == list(range(len(texts)))
    for r in found:
        words = [w.decode() for w in (texts[r["id"]] or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(run) for run in r["runs"]] == runs
        repeats = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_periodic_runs_of_a_very_long_text():
    began = time.monotonic()
    starts, lengths, periods = periodic_runs.periodic_runs(np.concatenate([np.arange(9), np.arange(600_000) % 70_001 + 9]))
    assert (starts.tolist(), lengths.tolist(), periods.tolist()) == ([9], [600_000], [70_001])
    assert len(periodic_runs.periodic_runs(np.zeros(600_000, np.int64))[0]) == 1
    assert time.monotonic() - began < 60


def test_squared_distances_are_exact():
    rng = np.random.default_rng(3)
    blocks, windows = rng.integers(0, 5000, (7, 16)), rng.integers(0, 5000, (7, 29))
    plain = [[((b - w[s : s + 16]) ** 2).sum() for s in range(14)] for b, w in zip(blocks, windows)]
    assert squared_distances(blocks, windows).tolist() == np.array(plain).tolist()


def plain_negatives(rows, step):
    rows = [(i, label, np.floor(np.array(v) * 256)) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            for rank, (score, negative, _) in enumerate(inside[:5], 1):
                yield anchor, i, rank, negative, -positive, -score


@pytest.mark.parametrize("shards", [1, 7])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, shards):
    rng = np.random.default_rng(shards)
    centres = rng.normal(size=(6, 10))
    vectors = (centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 10)) * 0.4).round(1).tolist()
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows[10:200:10] = [(i, vectors[0], 1) for i in range(10, 200, 10)]  # equal vectors tie
    rows += [(900, None, 1), (910, [1.0] * 9 + [None], 1), (920, [float("nan")] * 10, 2), (930, vectors[0], None)]
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", -(-len(rows) // shards))
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", 4)
    df = spark.createDataFrame([(*r, 0.5) for r in rows], "key long, v array<double>, label int, score double")
    found = hard_negatives.mine_hard_negatives(df, "key", "v", "label", F.col("key") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, 10))
    assert hard_negatives.mine_hard_negatives(df.limit(0), "key", "v", "label", F.lit(True)).collect() == []


def test_hard_negatives_with_vectors_of_different_lengths(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.9, 0.0, 5.0], 2), (3, [], 2)]
    df = spark.createDataFrame(rows, "key long, v array<double>, label int")
    found = hard_negatives.mine_hard_negatives(df, "key", "v", "label", F.col("key") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 230 * 256)]
