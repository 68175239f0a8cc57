"""The command line parses every job's arguments."""

from feedwright.cli import parser


def test_subcommands_parse():
    p = parser()
    args = p.parse_args(["cleanse", "--lines", "in", "--out", "out"])
    assert args.command == "cleanse" and args.out == "out"
    args = p.parse_args(["chat-stream", "--socket", "localhost:9999", "--stopwords", "s", "--token-table",
                         "t", "--counts", "c", "--rejects", "r", "--checkpoint", "k", "--once"])
    assert args.socket == "localhost:9999" and args.once and args.interval == 50
    args = p.parse_args(["report", "--rows", "r", "--roster", "o", "--parquet", "p"])
    assert args.fallback == "noprotocol" and args.jdbc_url is None


def test_session_is_sized_for_the_input(spark, sf0001):
    from feedwright.session import input_bytes, size_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert input_bytes(spark, [f"{sf0001}/plan_lines.parquet"]) > 0
    count = size_for_input(spark, [f"{sf0001}/plan_lines.parquet"])
    assert count >= 8
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_chat_commands_run_end_to_end(spark, sf0001):
    import os

    from pyspark.sql import functions as F

    from feedwright.cli import main
    from feedwright.jobs import chat
    from feedwright.session import fresh_path

    counts = fresh_path(spark, "cli-counts")
    main(["chat", "--records", f"{sf0001}/chat_records.parquet", "--stopwords",
          f"{sf0001}/stopword_lines.parquet", "--token-table", "feedwright_test.cli_tokens",
          "--counts", counts, "--rejects", fresh_path(spark, "cli-rejects")])
    expected = sorted(map(tuple, chat.chat_keyword_counts(spark, sf0001).collect()))
    got = spark.read.schema("chatkeywords string, occurance bigint").json(counts)
    assert sorted(map(tuple, got.collect())) == expected

    watched = fresh_path(spark, "cli-watched")
    records = spark.read.parquet(f"{sf0001}/chat_records.parquet").where(F.col("value").isNotNull())
    records.select("value").write.option("lineSep", "\n").text(watched)
    stream_counts = fresh_path(spark, "cli-stream-counts")
    main(["chat-stream", "--directory", watched, "--stopwords", f"{sf0001}/stopword_lines.parquet",
          "--token-table", "feedwright_test.cli_stream_tokens", "--counts", stream_counts,
          "--rejects", fresh_path(spark, "cli-stream-rejects"),
          "--checkpoint", fresh_path(spark, "cli-stream-ckpt"), "--once"])
    assert os.path.isdir(stream_counts)
    assert spark.table("feedwright_test.cli_stream_tokens").count() > 0


def test_batch_commands_run_from_landed_files(spark):
    from feedwright.cli import main
    from feedwright.schemas import PLAN_HEADER
    from feedwright.session import fresh_path
    from tests.small_tables import CHATS, LINES_1, LINES_2, ROSTER, ROWS
    from tests.test_sources import write_file

    landed, out = fresh_path(spark, "landed"), fresh_path(spark, "cli-files")
    plans = [f"1,2,2019-10-01,{state or ''},S,N,{url or ''},{customer or ''},M,No" for state, url, customer in ROWS]
    contents = {"feed1": LINES_1, "feed2": LINES_2, "plans": [PLAN_HEADER, *plans], "roster": ROSTER,
                "chats": [value for _, _, value in CHATS if value], "words": ["the", "is"]}
    for name, lines in contents.items():
        write_file(f"{landed}/{name}", f"{name}.txt", "\n".join(lines) + "\n")

    main(["cleanse", "--feed1", f"{landed}/feed1", "--feed2", f"{landed}/feed2", "--out", f"{out}/cleanse"])
    assert spark.read.parquet(f"{out}/cleanse/records").count() == 3
    assert spark.read.text(f"{out}/cleanse/merged").count() == 5
    rejected = spark.read.parquet(f"{out}/cleanse/rejects").select("reason", "value").collect()
    assert sorted(map(tuple, rejected)) == [("bad_arity", LINES_1[8]), ("bad_int", LINES_1[9]), ("blank_key", LINES_1[7])]

    main(["curate", "--text", "--rows", f"{landed}/plans", "--json", f"{out}/json", "--csv", f"{out}/csv",
          "--prepared-table", "feedwright_test.files_prepared", "--curated-table", "feedwright_test.files_curated"])
    assert spark.table("feedwright_test.files_prepared").count() == len(ROWS)
    main(["report", "--text", "--rows", f"{landed}/plans", "--roster", f"{landed}/roster", "--parquet", f"{out}/enriched"])
    assert spark.read.parquet(f"{out}/enriched").count() == 4
    main(["chat", "--text", "--records", f"{landed}/chats", "--stopwords", f"{landed}/words", "--token-table",
          "feedwright_test.files_tokens", "--counts", f"{out}/counts", "--rejects", f"{out}/chat-rejects"])
    assert spark.read.json(f"{out}/counts").where("chatkeywords = 'router'").first().occurance == 4
