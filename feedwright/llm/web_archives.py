"""Web archives (WARC 1.1): write pages, repeated payloads once, and read archives in parallel.

An archive is one long chain of records, each of which says how long it is. To read it in parallel,
tasks take byte ranges and look for anything that could be the start of a record. A payload may hold
such bytes too, so a candidate proves nothing by itself. Each task therefore follows the chain from
every candidate in its range to the first offset behind the range. Joining those hops to each other,
twice as far in every step, shows which offsets the chain from the start of the file passes through,
and only records on that chain are read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.storage import durable
from feedwright.operators.joins import join_dimension

RANGE_BYTES = 16 << 20
# A header longer than this isn't taken for one.
HEADER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MAX_TASKS = 20_000
BLANK_LINE = "\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
START = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\n(?i:content-length):[ \t]*([0-9]{1,18})[ \t]*(?=\r\n)")
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives state it."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    sha1 = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(sha1, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, letters)


def write_archives(
    df: DataFrame, id_col: str, url_col: str, payload_col: str, path: str, fetched: dt.datetime, least_bytes: int = 0
) -> None:
    """Write a record for every row: the payload, or a reference to a record with the same one.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the largest id is a
    ``response`` with the payload, the others are ``revisit`` records that refer to it. Smaller
    payloads are always written. A NULL payload is empty; without a URL the record names none.
    Record ids are ``urn:record:<id>``. Ids must be unique and not NULL.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    pages = pages.withColumn("bytes", F.octet_length("payload"))
    # A stronger hash than the archive's decides what is equal.
    pages = pages.withColumn("content", F.when(F.col("bytes") >= least_bytes, F.sha2("payload", 256)))
    repeated = pages.where("content is not null").groupBy(F.col("content").alias("same")).agg(
        F.max("id").alias("newest"), F.count("id").alias("copies")
    )
    repeated = durable(repeated.where("copies > 1").drop("copies"))
    pages = join_dimension(pages, repeated, "content", "same", "left")
    records = pages.select(_record(fetched).alias("value"))
    records.write.option("lineSep", BLANK_LINE).option("compression", "none").text(path)


def _record(fetched: dt.datetime) -> Column:
    """The whole record but for the blank line that ends it."""
    revisits = F.coalesce(F.col("newest") != F.col("id"), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(BLANK_LINE)
    )
    length = F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("bytes"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = fetched.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisits, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:record:"), "id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: <urn:record:"), "newest", F.lit(">"))),
        F.when(revisits, f"WARC-Profile: {IDENTICAL_PAYLOAD}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    payload = F.when(revisits, "").otherwise(F.col("payload").cast("string"))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BLANK_LINE), http, payload)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the uncompressed archives under ``path``, one row each.

    Payload digests are checked. ``payload`` is NULL for records that refer to another one and
    without ``with_payload``; ``payload_bytes`` is the full payload's size all the same. An archive
    that is cut off or damaged raises an error, as does a payload that doesn't fit its digest. Every
    executor must reach the files through the file systems that Arrow knows.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), F.col("length").alias("size"))
    files = files.where("size > 0")
    ranges = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))))
    tasks = min(MAX_TASKS, max(1, ranges.count()))
    found = ranges.repartition(tasks).mapInArrow(
        lambda batches: _find_hops(batches, range_bytes), "file string, size long, at long, behind long"
    )
    entries = _on_chain(durable(found))
    whole = entries.where("behind = size").select("file")
    damaged = files.join(whole, "file", "left_anti").first()
    if damaged:
        raise ValueError(f"cut off or damaged archive: {damaged['file']}")
    return entries.repartition(tasks).mapInArrow(lambda batches: _read(batches, range_bytes, with_payload), RECORD)


def _open(file: str) -> io.BufferedReader:
    source, name = FileSystem.from_uri(quote(file, safe="/:@"))
    return io.BufferedReader(source.open_input_file(name), 1 << 20)


def _find_hops(batches: Iterator[pa.RecordBatch], range_bytes: int) -> Iterator[pa.RecordBatch]:
    """For each candidate in a range, the first offset on its chain behind the range."""
    for batch in batches:
        for file, size, start in zip(*(column.to_pylist() for column in batch.columns)):
            with _open(file) as archive:
                archive.seek(start)
                data = archive.read(range_bytes + HEADER_BYTES)
            at, behind = _hops(data, min(range_bytes, size - start))
            columns = [pa.array([file] * len(at), pa.string()), pa.array([size] * len(at), pa.int64()), pa.array(at + start), pa.array(behind + start)]
            yield pa.RecordBatch.from_arrays(columns, ["file", "size", "at", "behind"])


def _hops(data: bytes, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of candidates before ``end`` and where their chains leave; those that break are left out."""
    starts = np.array([m.start() for m in START.finditer(data, 0, end + 10) if m.start() < end], np.int64)
    blanks = np.array([m.start() for m in re.finditer(rb"\r\n\r\n", data)] + [len(data) + HEADER_BYTES], np.int64)
    lengths = [(m.start(), int(m[1])) for m in LENGTH.finditer(data)] + [(2 * len(data) + 2 * HEADER_BYTES, 0)]
    stated_at = np.array([at for at, _ in lengths], np.int64)
    blank = blanks[np.searchsorted(blanks, starts)]
    stated = np.searchsorted(stated_at, starts)
    usable = (stated_at[stated] < blank) & (blank - starts <= HEADER_BYTES)
    starts, blank, stated = starts[usable], blank[usable], stated[usable]
    leaves: dict[int, int] = {}
    for at, header_end, which in zip(starts[::-1].tolist(), blank[::-1].tolist(), stated[::-1].tolist()):
        following = header_end + len(BLANK_LINE) + lengths[which][1] + len(BLANK_LINE)
        following = following if following >= end else leaves.get(following)
        if following is not None:
            leaves[at] = following
    kept = sorted(leaves)
    return np.array(kept, np.int64), np.array([leaves[at] for at in kept], np.int64)


def _on_chain(hops: DataFrame) -> DataFrame:
    """The hops that the chain from the start of each file passes through.

    Only a file's start and offsets that a hop leads to can be entries, which leaves about one hop
    for each range. The entries known double with every step.
    """
    targets = hops.select("file", F.col("behind").alias("at")).distinct()
    usable = hops.where("at = 0").unionByName(hops.where("at > 0").join(targets, ["file", "at"], "left_semi"))
    usable = durable(usable)
    jumps = usable.where("behind < size").select("file", "at", F.col("behind").alias("to"))
    reached = usable.where("at = 0").select("file", "at")
    while not jumps.isEmpty():
        reached = durable(reached.union(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))).distinct())
        onward = jumps.select("file", F.col("at").alias("through"), F.col("to").alias("over"))
        far = jumps.select("file", F.col("at").alias("first"), F.col("to").alias("through")).join(onward, ["file", "through"])
        jumps = durable(far.select("file", F.col("first").alias("at"), F.col("over").alias("to")))
    return usable.join(reached, ["file", "at"], "left_semi")


def _read(batches: Iterator[pa.RecordBatch], range_bytes: int, with_payload: bool) -> Iterator[pa.RecordBatch]:
    """The records on the chain from each entry until it leaves the entry's range."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for file, at, _, behind in zip(*(batch.column(n).to_pylist() for n in ("file", "at", "size", "behind"))):
            rows, held = [], 0
            with _open(file) as archive:
                archive.seek(at)
                while at < behind:
                    record, size = _next_record(archive, f"{file} at {at}")
                    at += size
                    rows.append(record if with_payload else (*record[:-1], None))
                    held += size
                    if held >= BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)


def _next_record(archive: io.BufferedReader, place: str) -> tuple[tuple, int]:
    """The record that starts here, in the order of ``RECORD``, and its size in the archive."""
    header, size = {}, len(first := archive.readline())
    if not START.fullmatch(first):
        raise ValueError(f"no record in {place}")
    while line := archive.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        header.setdefault(name.strip().lower(), value.strip())
    length = int(header["content-length"])
    block, end = archive.read(length), archive.read(len(BLANK_LINE))
    if len(block) < length or end != BLANK_LINE.encode():
        raise ValueError(f"damaged record in {place}")
    payload, full = block, length
    if header.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(BLANK_LINE.encode())
        stated = LENGTH.search(head + b"\r\n")
        full = int(stated[1]) if stated else len(payload)
    digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if header["warc-type"] == "revisit":
        payload = None
    else:
        full = len(payload)
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"payload doesn't fit its digest in {place}")
    ids = (header.get(n, "").strip("<>") or None for n in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    record_id, target, refers_to = ids
    return (record_id, header["warc-type"], target, refers_to, digest, full, payload), size + length + len(BLANK_LINE)
