"""Prepare a document corpus for language-model training, one stage after another.

Each stage is ``(name, function)``; the function takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with all their columns. The last stage returns the
packed training sequences instead. :func:`run` applies all of them to the table
``documents`` in ``data_dir``, writing every stage's result before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, packing, pii, simhash
from strata.llm.storage import free_name, stored


#: A clean text of a word or two may score little more than a guess, so only worse ones go.
LEAST_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are clearly in one of the languages that labelled ones have.

    Null texts and texts without letters go. Without any labelled document this raises ``ValueError``.
    """
    if docs.isEmpty():
        return docs
    return language.keep_languages(docs, language.learn(docs), min_score=LEAST_SCORE)


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart by id and text, as ids can repeat or be null."""
    name = free_name(docs, "key")
    # Known ids come first. All parts can be null, as they are once written and read back;
    # otherwise joins would cast the key and shuffle the documents twice.
    unknown, text = F.when(F.isnull("doc_id"), 1), F.when(F.isnotnull("text"), F.xxhash64("text"))
    key = F.struct(unknown.alias("unknown"), F.col("doc_id").alias("id"), text.alias("text"))
    return docs.withColumn(name, key), name


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Of rows with equal id and text any stays; one with an id stays rather than one without.
    Texts that are null or hold no word are alike. An empty table stays empty.
    """
    keyed, key = with_keys(docs)
    groups = simhash.near_duplicate_groups(keyed, shingle=3, radius=3, id_column=key)
    others = groups.where(F.col(key) != F.col("component_id")).select(key)
    return keyed.join(others, key, "left_anti").dropDuplicates([key]).drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whole or edited.

    Each row is judged by its own text, whatever its id. Null and empty texts hold no item.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    keyed, key = with_keys(docs)
    leaks = decontaminate.find_leaks(keyed, benchmark, id_column=key).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").drop(key)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their token ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
