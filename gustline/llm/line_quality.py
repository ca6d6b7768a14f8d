"""Quality rules for documents: repetition inside a text and lines that a host repeats across documents.

Lines are hashed in a normalised form and counted once per distinct text and host.
Lines that a larger share of a host's texts hold are taken as boilerplate. They can be
removed; a document that they make up almost wholly is rejected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import map_batches, written

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
#: Words in the windows whose repetition is counted.
WINDOW = 5
#: A line may stand in so many texts of a host, or in this share of them if that is more.
MAX_DOCUMENTS, MAX_SHARE = 10, 0.02
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in windows found twice or more, the first of them included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.fromiter(map(hash, zip(*(words[i:] for i in range(WINDOW)))), np.int64, n)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    hit, covered = np.isin(windows, twice), np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i:i + n] |= hit
    return int(covered.sum())


def line_hash(line: str) -> int:
    """64-bit hash of a line without regard to case and spacing."""
    return int.from_bytes(hashlib.blake2b(" ".join(line.casefold().split()).encode(), digest_size=8).digest(), "little", signed=True)


def measure(text: str) -> tuple[list[int], list[int], list[int]]:
    """The measures of one text; hashes and word counts of its lines, equal ones together."""
    words = text.encode().split()  # bytes split at ASCII white space alone
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    own: dict[int, int] = {}
    for line in lines:
        own[h] = own.get(h := line_hash(line), 0) + len(line.encode().split())
    return [len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)], [*own], [*own.values()]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(t.as_py()) for t in batch.column(3)]
        columns = [pa.array([x[0][i] for x in found], pa.int64()) for i in range(len(_MEASURES))]
        columns += [pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in (1, 2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column(4), *columns],
                                         names=["key", "id", "host", "text_hash", *_MEASURES, "lines", "line_words"])


def _measured_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return written(map_batches(rows, _measured, f"key long, id {id_type}, host string, text_hash long, {' long, '.join(_MEASURES)} long, lines array<long>, line_words array<long>"), "line_quality")


def _frequent_lines(measured: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """`its_host` and `line` of the lines that too many different texts of their host hold."""
    one_each = measured.groupBy("host", "text_hash").agg(F.min("key").alias("key"))
    texts = one_each.groupBy(F.col("host").alias("its_host")).agg(F.count(F.lit(1)).alias("n_texts"))
    held = measured.select("key", "host", F.explode("lines").alias("line"))
    counts = held.join(one_each.select("key"), "key", "left_semi").groupBy("host", "line").count().where(F.col("count") > max_documents)
    return written(counts.join(texts, F.col("host").eqNullSafe(F.col("its_host"))).where(F.col("count") > max_share * F.col("n_texts"))
                   .select("its_host", "line"), "frequent_lines")


def rate_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE, min_left: float = 0.3, min_words: int = 10,
                   max_repeated: int = 20, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its measures, `base_failed`, `n_boilerplate_words` and the verdict `kept`.

    `base_failed`: fewer than `min_words` words, or over `max_repeated` percent of them in
    repeated windows. A line is boilerplate when over `max_documents` different texts of
    its host, and over the share `max_share` of them, hold it; exact copies of a text count
    once, so they don't condemn each other.
    A document is kept if the base rules pass and, without boilerplate, `min_words` words
    and the share `min_left` of its words are left. Null and empty texts have no words
    and fail; documents without a host count as one host. Repeated rows are rated each.
    """
    measured = _measured_documents(docs, id_col, text_col, host_col)
    f = _frequent_lines(measured, max_documents, max_share)
    lines = measured.select("key", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select("key", "host", "x.*")
    boilerplate = (lines.join(f, (lines.host.eqNullSafe(f.its_host)) & (lines.lines == f.line))
                   .groupBy("key").agg(F.sum("line_words").alias("n_boilerplate_words")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (measured.join(boilerplate, "key", "left").fillna(0, ["n_boilerplate_words"])
            .withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))
            .select(F.col("id").alias(id_col), *_MEASURES, "base_failed", "kept", "n_boilerplate_words"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (host, text_hash, text, lines) to texts without the lines of these hashes."""
    for batch in batches:
        texts = []
        for text, lines in zip(batch.column(2), batch.column(3)):
            gone = set(lines.as_py())
            texts.append("\n".join(x for x in text.as_py().split("\n") if not x.strip(SPACES) or line_hash(x) not in gone))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["its_host", "its_hash", "left"])


def remove_frequent_lines(docs: DataFrame, max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE,
                          id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """`docs` without the lines that `rate_documents` takes as boilerplate.

    Rows are neither merged nor dropped; a text of such lines alone becomes empty, and one
    without them, null included, stays exactly as it is.
    """
    measured = _measured_documents(docs, id_col, text_col, host_col)
    f = _frequent_lines(measured, max_documents, max_share)
    lines = measured.select("host", "text_hash", F.explode("lines").alias("held"))
    gone = (lines.join(f, lines.host.eqNullSafe(f.its_host) & (lines.held == f.line))
            .groupBy(F.col("host").alias("its_host"), F.col("text_hash").alias("its_hash")).agg(F.collect_set("line").alias("lines")))
    rows = docs.select(F.struct("*").alias("row"), F.col(host_col).cast("string").alias("host"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    same = F.col("host").eqNullSafe(F.col("its_host")) & (F.col("text_hash") == F.col("its_hash"))
    texts = rows.join(gone, same).groupBy("its_host", "its_hash").agg(F.any_value(F.col("row")[text_col]).alias("text"), F.any_value("lines").alias("lines"))
    left = map_batches(texts, _without_lines, "its_host string, its_hash long, left string")
    text = F.coalesce("left", F.col("row")[text_col])
    return rows.join(left, same, "left").select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
