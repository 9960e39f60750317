"""Finds documents with equal text by naming blocks, without trusting any hash.

Texts are cut into blocks of fixed size.  Equal blocks get the same integer
name, different blocks different ones.  Adjacent names are then paired and the
pairs named again, until one name stands for the whole text: equal names mean
equal texts.  A text whose hash no other text has cannot equal one, so only the others
are cut.  Every step is a grouping with map-side combining, whose result is stored,
and a join with it: adaptive execution then splits a block that a third of all rows share.

Defined results: null text equals empty text; of rows that repeat exactly one
stays; a null id ranks below all others; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged, text_bytes

BLOCK_BYTES = 4096


def named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replaces the ``content`` columns by the integer ``name`` of their values."""
    names = (rows.select(*content, F.monotonically_increasing_id().alias("_ref")).dropna(subset=content)
             .groupBy(*content).agg(F.min("_ref").alias("name")))
    return rows.join(staged(names, "names"), content, "left").drop(*content)


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, row: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, sha256 (binary), and the identity
    (levels, name) that exactly the documents with the same text share.

    ``row`` is the column of that name in ``docs``, or else numbers its rows.
    """
    number = F.monotonically_increasing_id() if row is None else F.col(row)
    hashed = lambda *columns: docs.select(*columns, text_bytes()).withColumn("hash", F.xxhash64("text"))
    common = staged(hashed().groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
                    .select("hash", F.lit(True).alias("common")), "hashes")
    texts = (hashed(number.alias("row"), "doc_id").withColumn("sha256", F.unhex(F.sha2("text", 256)))
             .join(common, "hash", "left"))
    blocks = (texts.withColumn("blocks", F.when(F.col("common"), F.greatest(
                  F.lit(1), F.ceil(F.octet_length("text") / block_bytes))).otherwise(1).cast("int"))
              .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("row", "doc_id", "common", "blocks", "at", F.when(F.col("at") == 0, F.col("sha256")).alias("sha256"),
                      F.when(F.col("common"), F.substring("text", F.col("at") * block_bytes + 1, F.lit(block_bytes)))
                      .alias("block")))
    first = staged(named(blocks, ["block"]), "level")
    # A text of its own is named by its row, apart from all levels.
    done = first.where("common is null").select("row", "doc_id", "sha256", F.lit(-1).alias("levels"), F.col("row").alias("name"))
    level, levels = first.where("common").drop("common"), 0
    while True:
        whole = (level.where("blocks = 1").select("row", "doc_id", "sha256", F.lit(levels).alias("levels"), "name"))
        done = done.unionByName(whole)
        open_ = level.where("blocks > 1")
        if open_.isEmpty():
            return done
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = (open_.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("_at"))
                 .agg(F.first("doc_id").alias("doc_id"), F.max("sha256").alias("sha256"),
                      F.ceil(F.first("blocks") / 2).cast("int").alias("blocks"),
                      side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right"))
                 .withColumnRenamed("_at", "at"))
        level = staged(named(pairs, ["left", "right"]), "level")
        levels += 1


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, row: str | None = None) -> DataFrame:
    """One row per document: row, doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays.
    """
    names = text_names(docs, block_bytes, row)
    identity = ["levels", "name"]
    groups = names.groupBy(*identity).agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                          F.count(F.lit(1)).alias("group_size"))
    return names.join(groups, identity).select(
        "row", "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they are."""
    # Stored with their numbers: another job may split the files differently and number anew.
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    kept = exact_copies(numbered, row="_row").where("kept").select(F.col("row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
