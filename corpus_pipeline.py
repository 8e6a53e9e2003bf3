"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it wrote. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import find_benchmark_text
from tillwise.llm.languages import UNKNOWN, fit_profiles, identify_languages
from tillwise.llm.mixing import draw_mixture, write_order
from tillwise.llm.near_duplicates import keep_one_of_each_class
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.textarrays import cut_spans, documents, keep_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text, changed) -> DataFrame:
    """New texts where they changed, with their lengths."""
    new = docs.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    return new.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a known language: those without letters, and those that share nothing with any
    language learned."""
    return identify_languages(docs, fit_profiles(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") > 0)).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_class(docs).select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that recur anywhere in what is left."""
    cleaned = remove_repeated_passages(docs)
    return _with_text(cleaned, F.col("kept_text"), F.col("n_removed") > 0)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    found = find_benchmark_text(docs, documents(spark, folder, "benchmark"))
    return _with_text(found, cut_spans(F.col("text"), F.col("spans")), F.size("spans") > 0)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources by weight into shuffled shards; a row for each time that a document is taken."""
    return write_order(draw_mixture(docs))


STAGES = [
    ("languages", in_known_languages),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
