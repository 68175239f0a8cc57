"""Join strategies for a large fact side against a dimension of unknown size.

A dimension is broadcast only after its size has been measured: at most ``max_rows`` rows and
``max_bytes`` bytes of string data. Beyond that the join shuffles, and keys that hold a large
share of the fact rows are salted so that no single task receives a hot key's rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
HOT_KEY_SHARE = 0.02
SALT_BUCKETS = 32


def fits_broadcast(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> bool:
    """Measure ``df`` and say whether it is small enough to ship to every executor.

    One aggregate, summed inside each task before anything moves. Bytes count the UTF-8 length of string columns plus
    eight bytes for every other column. Limits default to the module's bounds.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    max_bytes = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    widths: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    width = widths[0] if len(widths) == 1 else sum(widths[1:], widths[0])
    probe = df.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")
    )
    row = probe.first()
    return row["rows"] <= max_rows and row["bytes"] <= max_bytes


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> list:
    """Non-NULL key values that hold at least ``share`` of the rows of ``df``.

    There are at most ``1 / share`` of them, so the list is bounded whatever the data size. One pass:
    the total is observed while the most frequent keys are found, from counts summed up in each task.
    """
    share = HOT_KEY_SHARE if share is None else share
    seen = Observation()
    counted = df.groupBy(key).count().observe(seen, F.sum("count").alias("rows"))
    top = counted.orderBy(F.desc("count")).limit(math.ceil(1 / share) + 1).collect()  # and perhaps NULL
    if not top:  # nothing is observed where Spark finds out early that there are no rows
        return []
    threshold = max(2, int((seen.get["rows"] or 0) * share))
    return [r[0] for r in top if r[0] is not None and r["count"] >= threshold]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    keys: list,
    buckets: int | None = None,
) -> DataFrame:
    """Shuffle join that spreads each hot key of ``big`` over ``buckets`` tasks.

    Rows of ``big`` with a hot key get a salt from their own columns, so a retried task salts them
    alike; the matching rows of ``small`` are copied once per salt. NULL keys match nothing and are
    spread too. Other keys keep salt 0 and join as usual. ``how`` must
    keep ``big`` on the left: inner, left, left_semi or left_anti.
    """
    buckets = SALT_BUCKETS if buckets is None else buckets
    salt = "__salt"
    hot_big = F.col(big_key).isin(keys) | F.col(big_key).isNull()
    salted_big = big.withColumn(
        salt,
        F.when(hot_big, F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    hot_small = F.col(small_key).isin(keys)
    salted_small = small.withColumn(
        salt,
        F.explode(
            F.when(hot_small, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
                F.array(F.lit(0))
            )
        ),
    )
    cond = (salted_big[big_key] == salted_small[small_key]) & (
        salted_big[salt] == salted_small[salt]
    )
    joined = salted_big.join(salted_small, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.drop(salted_big[salt])
    return joined.drop(salted_big[salt]).drop(salted_small[salt])


def join_dimension(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    max_rows: int | None = None,
    max_bytes: int | None = None,
    hot_share: float | None = None,
    broadcast: bool | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join a fact frame to a dimension: broadcast when measured small, else a salted shuffle.

    The join condition is ``big[big_key] == small[small_key]``; NULL keys match nothing.
    Both key columns stay in the output of inner and left joins. ``broadcast`` passes a size
    decision the caller has already proven (for example on the raw rows a deduplicated
    dimension comes from); ``None`` measures ``small`` itself. ``hot`` passes on keys that
    :func:`hot_keys` found on an earlier form of ``big``, which spares building ``big`` to count them.
    """
    if broadcast is None:
        broadcast = fits_broadcast(small, max_rows, max_bytes)
    if broadcast:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    if big.isStreaming:
        return big.join(small, big[big_key] == small[small_key], how)
    keys = hot_keys(big.select(big_key), big_key, hot_share) if hot is None else hot
    return salted_join(big, small, big_key, small_key, how, keys)
