"""Clean a text corpus and turn it into tokens, stage by stage.

Each stage takes the documents that the one before it kept and writes what it
keeps itself: documents in a recognised language, those that pass the quality
rules, one of each group of near duplicates, those that give no benchmark item
away, and finally the same with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, decontamination, language, quality, simhash
from ledgerlens.llm.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.keep_clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return bpe.tokenized(docs)


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages, each of which is written
    under the shared folder before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "_"))
    return docs
