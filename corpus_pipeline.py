"""From raw documents to the token ids of a training mix, in five stages.

Each stage takes the documents that the one before it kept and has written as Parquet.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import language_id, line_dedup, mixing, near_duplicates, piece_encoding
from gustline.llm.queries import tokenizer_file
from gustline.llm.tables import passing_tables, read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """`n_chars` after texts have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and doubtful ones go."""
    longer = "_" * (1 + max(map(len, docs.columns)))  # so that no name is taken
    names = {"lang_col": f"{longer}lang", "score_col": f"{longer}score", "rejected_col": f"{longer}rejected"}
    found = language_id.identify(docs, language_id.train(docs), **names)
    return found.where(~F.col(names["rejected_col"])).drop(*names.values())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document, or they themselves, held before."""
    return _recounted(line_dedup.remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed to their weights; a document may be left out, cut at the edge of a block or repeated."""
    return _recounted(mixing.mix_documents(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as piece ids, 4 bytes each, with begin and end ids."""
    encoded = piece_encoding.encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")
    return encoded.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in `folder`. Only the last one's table is left on disk."""
    docs = read_table(spark, folder, "documents")
    with passing_tables(spark) as result:
        for name, stage in STAGES:
            with passing_tables(spark) as kept:
                write = result if name == STAGES[-1][0] else kept
                docs = write(stage(spark, docs, folder), f"stage_{name}")
    return docs
