"""Exact duplicates by content-defined chunk recipes, in DataFrame functions only.

A text is cut where its own content says so: at the first line or sentence end after
``MIN_CHUNK`` characters. Each chunk gets a short identifier, and a store of the distinct chunks
verifies that no identifier stands for two contents. A document is then the ordered list of its
chunk identifiers, and equal lists mean equal texts. Only these lists are shuffled, never texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.grouped import join_groups
from feedwright.llm.storage import durable

MIN_CHUNK = 512
MAX_CHUNK = 4096
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK - 2}}}?(?:\n|[.!?] )|.{{1,{MAX_CHUNK}}}"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the much faster general function."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """SHA-256 of the text that decides equality: A-Z in lower case, NULL as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def duplicate_groups(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z; the largest id of each stays.

    Returns one row per input row: ``id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. NULL and empty texts are equal. Rows that repeat the
    kept id are all marked kept; rows without an id are kept only if no row of the group has one.
    """
    plain = df.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    cut = plain.select("id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks"))
    recipes = durable(
        cut.select(
            "id",
            "text_sha256",
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
            F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
        )
    )
    recipes = _verified(recipes)
    recipes = recipes.withColumn("recipe_hash", F.xxhash64("recipe"))
    groups = durable(
        recipes.groupBy("recipe_hash", F.col("recipe").alias("same_recipe")).agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
    )
    named = join_groups(recipes, groups, "recipe_hash", "group_size").where("recipe = same_recipe")
    return named.select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _verified(recipes: DataFrame) -> DataFrame:
    """Recipes whose identifiers each stand for one content.

    The store of distinct chunks shows which short identifiers, if any, two contents share: of n
    chunks about n * n / 2**65, a handful even for 10**11. Recipes name such chunks by digest.
    """
    pairs = F.explode(F.arrays_zip("recipe", "digests")).alias("chunk")
    store = recipes.select(pairs).select("chunk.recipe", "chunk.digests").distinct()
    shared = [r[0] for r in store.groupBy("recipe").count().where("count > 1").select("recipe").collect()]
    named = F.transform(
        F.arrays_zip("recipe", "digests"),
        lambda c: F.when(c["recipe"].isin(shared), F.hex(c["digests"])).otherwise(c["recipe"].cast("string")),
    )
    return recipes.select("id", "text_sha256", (named if shared else F.col("recipe")).alias("recipe"))
