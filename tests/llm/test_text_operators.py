"""Small invented texts, odd ones included, against the plain definition of each operator."""

import hashlib
import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedwright.llm import byte_bpe, exact_dedup, grouped, language_id, near_dedup, personal_data, token_counts
from feedwright.llm import shingles as shingles_of

SCHEMA = "doc_id long, text string, lang string, score double, id long"
BASE = "the quick brown fox jumps over the lazy dog while seven small birds watch from an old oak tree near the river bank "
ODD = [None, "", " \t\n", "a", "A", "a", "été ÉTÉ", "中文文本", "x" * 5000, "1 2 3", "\U0001f600 ok", "no space" * 900]


def frame(spark, texts, langs=None):
    """Rows with columns whose names clash with those the operators return."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, lang, 0.5, -i) for i, (t, lang) in enumerate(zip(texts, langs))], SCHEMA)


def ascii_lower(text):
    return (text or "").encode().lower()


def shingles(text):
    words = ascii_lower(text).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_duplicates(spark):
    long = ("Sentence one. Another line\n" * 400)
    texts = [*ODD, long, long.upper(), long + "x", long]
    rows = exact_dedup.duplicate_groups(frame(spark, texts), "doc_id", "text").collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[ascii_lower(texts[r["id"]])]
        digest = hashlib.sha256(ascii_lower(texts[r["id"]])).hexdigest()
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (max(group), len(group), r["id"] == max(group), digest)


def test_chunks_add_up_to_the_text(spark):
    text = "Word after word. " * 900 + "z" * 9000 + "\nend"
    chunks = spark.range(1).select(F.regexp_extract_all(F.lit(text), F.lit(exact_dedup.CHUNK), F.lit(0))).first()[0]
    assert "".join(chunks) == text
    assert max(map(len, chunks)) <= exact_dedup.MAX_CHUNK


def test_identifiers_shared_by_two_contents_are_told_apart(spark):
    # Made-up recipes: identifier 7 stands for two different chunks.
    rows = [(1, "a", [7, 8], [b"x", b"z"]), (2, "b", [7, 8], [b"y", b"z"]), (3, "c", [7, 8], [b"x", b"z"])]
    recipes = spark.createDataFrame(rows, "id long, text_sha256 string, recipe array<long>, digests array<binary>")
    found = {r["id"]: tuple(r["recipe"]) for r in exact_dedup._verified(recipes).collect()}
    assert found[1] == found[3] != found[2]


def test_near_duplicates_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_BLOCK", 60)  # several blocks for one cluster
    monkeypatch.setattr(near_dedup, "SKETCHES_PER_BLOCK", 2)
    texts = [*ODD, BASE * 3, BASE * 3 + "end", "start " + BASE * 3, BASE.upper()]
    words = (" ".join(f"w{i}" for i in range(60))).split()
    texts += [" ".join(words[k:] + [f"n{k}x{j}" for j in range(k)]) for k in range(0, 12, 2)]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    rows = near_dedup.near_duplicates(frame(spark, texts), "doc_id", "text").collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }


def test_large_groups_of_copies_spread_over_tasks(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("group"))
    groups = rows.groupBy("group").count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = grouped.join_groups(rows, groups, "group", "count").withColumn("task", F.spark_partition_id())
        assert joined.select("id").distinct().count() == joined.count() == 30_000
        assert joined.groupBy("task").count().agg(F.max("count")).first()[0] < 3000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_long_words_stay_whole():
    word = "".join(chr(97 + i * i % 23) for i in range(1000)) * 3000
    alone = shingles_of.word_hashes(word)
    assert len(alone) == 1
    for before in ("some words ", "x" * 700_000 + " ", "ab " * 500_000):
        hashes, firsts = shingles_of.hashed_words((before + word + " end").encode())
        assert len(hashes) == len(before.split()) + 2
        assert (hashes[-2], firsts[-2]) == (alone[0], len(before))
    assert shingles_of.word_hashes(word[:-1] + "~")[0] != alone[0]


def test_sketch_estimates_high_similarity():
    one = near_dedup.shingle_set(" ".join(f"w{i}" for i in range(1000)))
    other = near_dedup.shingle_set(" ".join(f"w{i}" for i in range(100, 1000)))
    sketches = [near_dedup.odd_sketch(near_dedup.minhash(s)) for s in (one, other)]
    assert abs(near_dedup.sketch_similarity(sketches[0], sketches[1][None])[0] - 0.9) < 0.1


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_token_counts_equal_the_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*ODD, "It's <|endoftext|> here", "ΣΟΣ é", "I'LL 12.5% don't", "\u208f's \u0558's", BASE]
    tokenizer = token_counts.load_counter(path).tokenizer
    rows = token_counts.count_tokens(frame(spark, texts), "doc_id", "text", path).collect()
    for r in rows:
        text = texts[r["id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_encoding_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*ODD, "  a  b\n\n c", (BASE + "\n  ") * 1200]
    df = frame(spark, texts)
    encoding = byte_bpe.load_encoding(path)
    tokens = byte_bpe.encode_texts(df, "doc_id", "text", path)
    for r in tokens.collect():
        assert list(r["tokens"]) == encoding.encode_ordinary(texts[r["id"]] or "")
    for r in byte_bpe.decode_tokens(tokens, "id", "tokens", path).collect():
        assert bytes(r["data"]) == (texts[r["id"]] or "").encode()
    for r in byte_bpe.round_trip_digests(df, "doc_id", "text", path).collect():
        ids = encoding.encode_ordinary(texts[r["id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["id"]] or "").encode()).hexdigest()


def test_languages(spark):
    # Made-up samples of two languages.
    english, german = BASE, "der schnelle braune fuchs springt ueber den faulen hund und die voegel schauen vom alten baum am fluss zu "
    train = frame(spark, [english, english[20:], german, german[10:], None], ["en", "en", "de", "de", "en"])
    profiles = language_id.learn_profiles(train, "text", "lang")
    texts = [*ODD, "the birds watch the river", "der hund und die voegel"]
    rows = language_id.identify_languages(frame(spark, texts), F.col("text"), profiles, {"key": F.col("doc_id")}).collect()
    found = {r["key"]: r["lang_pred"] for r in rows}
    assert len(rows) == len(texts)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert (found[len(ODD)], found[len(ODD) + 1]) == ("en", "de")
    for i, text in enumerate(ODD):
        assert (found[i] == "und") == (not any(c.isalpha() for c in text or ""))


def test_letter_runs_against_plain_counts(monkeypatch):
    texts = [t or "" for t in ODD if len(t or "") < 100]
    texts += ["ab, cd. Efg 12 hi", BASE, "ΟΔΟΣ ΟΔΟΣ. İstanbul", "x", " a ", "1", "  b1  c"]
    for size in (1, 2, 3, 7, 1 << 20):
        monkeypatch.setattr(language_id, "WINDOW_CHARS", size)
        for text in texts:
            letters = "".join(c if c.isalpha() else " " for c in text.lower())
            padded = f" {' '.join(letters.split())} " if letters.split() else ""
            expected = Counter(letters.replace(" ", ""))
            for n in (2, 3):
                runs = (padded[i : i + n] for i in range(len(padded) - n + 1))
                expected.update(r for r in runs if " " not in r[1:-1])
            packed = {sum(ord(c) << 21 * i for i, c in enumerate(g[::-1])): n for g, n in expected.items()}
            grams, counts = language_id.ngram_counts(text)
            assert dict(zip(grams.tolist(), counts.tolist())) == packed


@pytest.mark.parametrize("held", [1, 2_000_000])
def test_languages_against_plain_distances(spark, monkeypatch, held):
    monkeypatch.setattr(language_id, "GRAMS_HELD", held)
    # Made-up training texts of two languages.
    train = [(BASE, "en"), (BASE[30:], "en"), ("der hund und die voegel am fluss", "de"), ("alte baeume am ufer", "de")]
    profiles = language_id.learn_profiles(frame(spark, *zip(*train)), "text", "lang")

    def ranked(texts):
        total = Counter()
        for text in texts:
            total.update(dict(zip(*(a.tolist() for a in language_id.ngram_counts(text)))))
        return sorted(total, key=lambda g: (-total[g], g))[: language_id.PROFILE_SIZE]

    plain = {lang: ranked([t for t, known in train if known == lang]) for lang in ("de", "en")}
    worst = language_id.PROFILE_SIZE
    for text in ["birds near the old bank", "die alten voegel", "zzz", "am hund the fox"]:
        top = ranked([text])
        distance = {
            lang: sum(abs(i - places.index(g)) if g in places else worst for i, g in enumerate(top))
            for lang, places in plain.items()
        }
        best = min(distance, key=distance.get)
        lang, score = profiles.identify(text)
        assert lang == best and score == pytest.approx(1 - distance[best] / (len(top) * worst))


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def passes(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
        return {
            "email": True,
            "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    found = [
        (m.start(), i, kind, m.end())
        for i, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if passes(kind, m[0])
    ]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark):
    # Invented addresses and numbers, some malformed on purpose.
    texts = [
        *ODD,
        "\U0001f600 a@b.com_x@y.org, c@d..e f@g.h.i- @x.y z@-",
        "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.1.1 9.9.9.99999999999999999999",
        "4111 1111 1111 1111 and 4111-1111-1111-1112, 5 5 5, +1 (555) 010-9999 +12",
        "call (555) 010-1234 now; mail jane [at] example [dot] com",
        "7" * 30000 + " " + "a" * 30000 + "@",
    ]
    rows = personal_data.find_personal_data(frame(spark, texts), "doc_id", "text").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r["base"]] == plain_spans(texts[r["id"]])
        assert not {s["start"] for s in r["added"]} & {s["start"] for s in r["base"]}


def test_classifier_trusts_labelers_that_agree(spark):
    votes = [(1, 1, 1)] * 40 + [(-1, -1, -1)] * 40 + [(1, 1, 0)] * 20 + [(-1, -1, 0)] * 20
    spans = [([(0, 0, 1, *v)],) for v in votes]
    found = personal_data.train_classifier(spark.createDataFrame(spans, f"spans {personal_data.SPANS}"))
    yes, no = ([F.lit(x)] * 3 for x in (1, -1))
    row = spark.range(1).select(found.probability(yes), found.probability(no)).first()
    assert row[0] > 0.9 > 0.1 > row[1]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: exact_dedup.duplicate_groups(df, "doc_id", "text"),
        lambda df: near_dedup.near_duplicates(df, "doc_id", "text"),
        lambda df: personal_data.find_personal_data(df, "doc_id", "text"),
        lambda df: language_id.identify_languages(
            df, F.col("text"), language_id.learn_profiles(df, "text", "lang"), {"key": F.col("doc_id")}
        ),
    ],
)
def test_empty_tables(spark, operator):
    assert operator(frame(spark, ["a"]).limit(0)).count() == 0


def test_personal_data_among_very_many_numbers(spark):
    numbers = ", ".join(str(10 + i % 90) for i in range(100_000))
    pairs = "; ".join(f"555-123-{1000 + i} a{i}@b.com" for i in range(3000))
    texts = [f"mail x@example.com {numbers} from 8.8.8.8", pairs]
    began = time.monotonic()
    rows = {r["id"]: r for r in personal_data.find_personal_data(frame(spark, texts), "doc_id", "text").collect()}
    assert time.monotonic() - began < 60
    found = [(s["kind"], texts[0][s["start"] : s["end"]]) for s in rows[0]["base"]]
    assert found == [("email", "x@example.com"), ("ip", "8.8.8.8")]
    assert [texts[1][s["start"] : s["end"]] for s in rows[1]["base"]] == [f"a{i}@b.com" for i in range(3000)]
    strict = [(s["start"], s["end"]) for s in rows[1]["base"]]
    assert all(texts[1][s["start"] : s["end"]].startswith("555-") for s in rows[1]["added"]) and len(strict) == 3000
