"""Jobs that apply each operator to its whole table.

Every job takes ``(spark, data_dir)``, reads the tables it needs from that folder
and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, filter_audit, language, licences, neighbours, packing, pages, passages, pieces, pii, simhash, spelling, suffixes


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, radius=3)


def held_out(doc_id) -> Column:
    """Documents kept out of training: a quarter, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = table(spark, data_dir, "documents")
    net = language.learn(documents.where(~held_out("doc_id")))
    return language.identify(documents, net).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, whole or edited."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document: counts by format, and all spans."""
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed("base"), 256).alias("base_sha256"), pii.listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens.

    The tokenizer lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer, capacity=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-byte strings of earlier ones."""
    found = suffixes.remove_repeated_strings(table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 50-word passages of earlier ones."""
    found = passages.remove_repeated_passages(table(spark, data_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, among all others."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, by licence family."""
    documents = table(spark, data_dir, "documents")
    return licences.find_licences(documents, licences.learn(documents))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these give back.

    The model lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = table(spark, data_dir, "documents").select("doc_id", pieces.encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode("ids", model), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per source, and their fair shares."""
    counts = filter_audit.count_failures(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return filter_audit.audit_filters(counts)


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def damaged_words(documents: DataFrame) -> DataFrame:
    """The words of all documents, about one in a hundred without one of its letters.

    A checksum of document and word chooses which word loses which letter, so that
    there are misspelt words whose right spelling is known.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-z\u00C0-\u00FF]+"), F.lit(0))
    words = documents.select("doc_id", F.explode(runs).alias("run"))
    # Only A to Z change; a plain lower() does that much faster where there is nothing else.
    plain = F.octet_length("run") == F.length("run")
    lowered = F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower()))
    words = words.select("doc_id", lowered.alias("run"))
    check = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run"))
    words = words.withColumn("check", check).withColumn("place", F.expr("int(check % length(run))"))
    damaged = F.expr("concat(left(run, place), substring(run, place + 2))")
    return words.select(F.when(F.col("check") % 97 == 0, damaged).otherwise(F.col("run")).alias("word"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual form of every word of the documents, some of which are misspelt on purpose."""
    return spelling.group_variants(spelling.count_words(damaged_words(table(spark, data_dir, "documents"))))
