"""Corpus queries: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import decontamination, language_id, license_scan, line_dedup, line_quality, mixing, near_duplicates, phrase_mining, piece_encoding, token_counts
from gustline.llm.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every document that repeat earlier ones, exactly or within two edits."""
    return line_dedup.find_repeated_lines(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    return line_quality.rate_documents(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources by weight takes."""
    return mixing.mix_sized(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; `held_out` marks the other third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return piece_encoding.decode_ids(encoded, model).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and a digest of the items they come from."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most beyond chance."""
    return phrase_mining.top_phrases(read_table(spark, folder, "documents"))
