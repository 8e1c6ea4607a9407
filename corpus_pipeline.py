"""From raw documents to token ids: the stages of the training corpus, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflux.llm import bpe, decontamination, language, line_dedup, ngram_join
from thermoflux.session import scratch_path, write_table
from thermoflux.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; all columns stay as they are."""
    return docs.join(ids.select(F.col("doc_id").alias("__gone")).distinct(), F.col("doc_id") == F.col("__gone"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language: those with no letter, and those between two languages.

    Where no document names its language there is none to learn, and only those with no letter go.
    """
    model = language.fit_languages(docs)
    if not model["languages"]:
        return _without(docs, docs.where(~F.coalesce("text", F.lit("")).rlike(r"\p{L}")))
    found = language.predict_languages(docs, model)
    return _without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | F.col("ambiguous")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; a document with nothing left goes."""
    kept = line_dedup.remove_repeated_lines(docs).where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return _without(docs, ngram_join.near_duplicate_groups(docs).where("doc_id != component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, decontamination.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
