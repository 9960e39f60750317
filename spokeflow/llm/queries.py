"""The corpus operators applied to the stored tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, exact, jaccard, mixing, packing, passages, quality, secrets, substrings, token_counts, toxicity, urls
from .common import documents

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"
BYTE_PAIRS_FILE = "byte_bpe_50k.json"


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, read where the driver program runs."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def file_bytes(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, read where the driver program runs."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def labelled_good(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack(documents(spark, folder), tokenizer_json())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = documents(spark, folder)
    return quality.judge(docs, quality.ngram_weights(docs, labelled_good(spark, folder)))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixing.mix(documents(spark, folder)).selectExpr(
        "doc_id", "source", "size", "source_size", "target", "copies * size AS taken", "copies")


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its text."""
    return exact.exact_copies(documents(spark, folder)).drop("row")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: 90 % common three-word shingles."""
    return jaccard.near_copies(documents(spark, folder), width=3, percent=90)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return token_counts.count_tokens(documents(spark, folder), pieces)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.alignment_digests(documents(spark, folder), file_bytes(BYTE_PAIRS_FILE).decode(),
                                       file_bytes(PIECES_FILE))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict of every page's url."""
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    return urls.judge_urls(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), rules)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words without the 50-word passages that an earlier one has."""
    return passages.remove_repeated_passages(documents(spark, folder)).drop("kept_text")


def remove_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes without the 50-byte strings that an earlier one has."""
    return substrings.remove_repeated_substrings(documents(spark, folder)).drop("kept_text")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secrets.find_secrets(documents(spark, folder))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    return (toxicity.score(docs, *toxicity.learn(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted", "terms"))
