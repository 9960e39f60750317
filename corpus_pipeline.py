"""Prepares a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run`` stores
every stage's result as Parquet and hands it to the next.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm import exact, jaccard, mixing, packing, quality
from spokeflow.llm.common import documents, staged
from spokeflow.llm.queries import labelled_good, tokenizer_json


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that read like junk; null text does."""
    weights = quality.ngram_weights(docs, labelled_good(spark, folder))
    # The columns travel as one, so that none clashes with a count.
    judged = quality.judge(docs.select("text", F.struct("*").alias("_doc")), weights, keep=("_doc",))
    # Exploded: a filter on the verdict itself would compute its counts again for each use.
    return (judged.select("_doc", F.explode(F.array("kept")).alias("_kept")).where("_kept").select("_doc.*"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return jaccard.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that sources reach their target weights.

    Rows are told apart by number, so they may share a doc_id.
    """
    numbered = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    taken = mixing.mix(numbered, keys=("_row",)).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return (numbered.join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("n-gram Jaccard join", near_copies),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "stage")
    return docs
