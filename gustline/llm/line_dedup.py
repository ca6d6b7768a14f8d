"""Lines that repeat earlier lines of the corpus, exactly or within a few edits.

Two lines within `k` edits share at least one of k + 1 segments of the shorter one, at
nearly the same place. Every distinct line is indexed by its own segments and probes the
indexes of equal and slightly shorter lines with the few substrings that could match.
Lines that meet are compared by banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.edit_distance import within_distance
from gustline.llm.filters import filter_of, may_hold
from gustline.llm.groups import pairs_of_blocks, sorted_groups
from gustline.llm.shingles import mixed, prefix_sums, span_hashes
from gustline.llm.tables import batches_of, distinct_documents, document_digest, map_batches, written

MAX_EDITS, MIN_CHARS = 2, 20
#: Bytes of text, pairs of lines and characters in them that are worked on at a time.
_BYTES, _PAIRS, _CELLS = 1 << 20, 1 << 13, 1 << 21
#: Bits of the filter by which a task knows the lines that have met another.
_FILTER_BITS = 1 << 23
#: Lines compared with each other in one piece of work.
_GROUP = 1000


def _lines(texts: pa.StringArray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts, and start, end, text and number in its text of each line of `min_chars` or more that is not blank."""
    joined = [t.as_py() for t in texts]
    codes = np.frombuffer("\n".join(joined).encode("utf-32-le"), "<u4")
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.concatenate([[0], ends[:-1] + 1])
    per_text = np.array([t.count("\n") + 1 for t in joined])
    owner = np.repeat(np.arange(len(joined)), per_text)
    number = np.arange(len(starts)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    filled = np.append(0, np.cumsum((codes != 32) & ((codes < 9) | (codes > 13))))
    taken = (ends - starts >= min_chars) & (filled[ends] > filled[starts])
    return codes, starts[taken], ends[taken], owner[taken], number[taken]


def segment_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """Keys of each line (lines x keys): first its own `edits` + 1 segments, then its probes; -1 where a probe doesn't fit."""
    own, probes = [], []
    for shorter in range(edits + 1):
        length = ends - starts - shorter  # of the lines whose index is probed
        short, longer = length // (edits + 1), length % (edits + 1)
        for i in range(edits + 1):
            extra = np.maximum(i - (edits + 1 - longer), 0)
            at, size = i * short + extra, short + (i >= edits + 1 - longer)
            # edits before the segment and edits after it bound how far it can have moved
            least, most = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            for shift in range(least, most + 1):
                begin = starts + at + shift
                fits = (begin >= starts) & (begin + size <= ends) & (length > 0)
                begin = np.where(fits, begin, starts)
                place = (length * (edits + 1) + i).astype(np.uint64)
                key = mixed(span_hashes(sums, begin, begin + np.where(fits, size, 0)) ^ place * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                (own if shorter == shift == 0 else probes).append(np.where(fits, key, -1))
    return np.stack(own + probes, axis=1)


def _keyed(edits: int, min_chars: int):
    """Batches of (key, id, text) to lines; those of `min_chars` or more have segment keys.

    Each text also gives a row without a line, so that texts without lines aren't lost.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in batches_of(b, 2, _BYTES)):
            codes, starts, ends, owner, number = _lines(batch.column(2), 1)
            sums, long = prefix_sums(codes), ends - starts >= min_chars
            keys = segment_keys(sums, starts[long], ends[long], edits)
            bounds = pa.array(np.append(0, np.cumsum(long * keys.shape[1])).astype(np.int32))
            names, n = ["key", "id", "number", "line", "chars", "keys"], batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([-1] * n, pa.int32()), pa.nulls(n, pa.int64()), pa.array([0] * n, pa.int32()), pa.nulls(n, pa.list_(pa.int64()))], names=names)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(number.astype(np.int32)),
                pa.array(span_hashes(sums, starts, ends).view(np.int64)), pa.array((ends - starts).astype(np.int32)),
                pa.ListArray.from_arrays(bounds, pa.array(keys.reshape(-1)))], names=names)
    return keyed


def _texts_of(known: np.ndarray, min_chars: int):
    """Batches of (text) to the lines whose hashes the filter `known` may hold."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in batches_of(b, 0, _BYTES)):
            codes, starts, ends, _, _ = _lines(batch.column(0), min_chars)
            lines = span_hashes(prefix_sums(codes), starts, ends)
            hit = np.flatnonzero(may_hold(known, lines))
            yield pa.RecordBatch.from_arrays([pa.array(lines[hit].view(np.int64)), pa.array(
                [codes[starts[i]:ends[i]].tobytes() for i in hit], pa.binary())], names=["line", "codes"])
    return found


def _earlier(edits: int):
    """Rows (work, line, code points) sorted by work and first occurrence to lines with an earlier one within `edits`."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, left, right, pairs, cells = [], [], [], [], 0

        def links():
            near = np.flatnonzero(within_distance(left, right, edits))
            seen = {}
            for i in near:
                seen.setdefault(pairs[i][0], pairs[i][1])
            return pa.RecordBatch.from_arrays([pa.array([*seen], pa.int64()), pa.array([*seen.values()], pa.int64())], names=["line", "near"])

        for names, strings in sorted_groups(batches):
            names, strings = [x.as_py() for x in names], [np.frombuffer(x.as_py(), "<u4") for x in strings]
            for j in range(1, len(names)):
                for i in range(j):
                    if names[i] != names[j] and abs(len(strings[i]) - len(strings[j])) <= edits:
                        left.append(strings[i])
                        right.append(strings[j])
                        pairs.append((names[j], names[i]))
                        cells = max(cells, len(strings[i]))
                        if len(pairs) >= _PAIRS or len(pairs) * cells >= _CELLS:
                            yield links()
                            left, right, pairs, cells = [], [], [], 0
        yield links()
    return compared


def find_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                        id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """One row per document: `id_col`, `n_lines`, `repeated`, `near_repeated`, `earlier_docs` and `emptied`.

    Documents are read in order of their ids, their lines (split at line breaks) from the
    top. A line is repeated when an equal one stood earlier. One of `min_chars` characters
    or more is near-repeated when an earlier, different one is within `max_edits` edits.
    Both are lists of line numbers from 0; blank lines are left alone. `earlier_docs` holds
    the ids of the documents repeated, `n_lines` the number of lines that are not blank.
    `emptied`: all of them are repeated or near-repeated, and one at least has `min_chars`
    characters or more. Null and empty texts have none. Of repeated rows the first keeps
    its lines. `digest` adds `d1` and `d2`, which tell documents apart by id and text.
    """
    ids = F.struct(F.col(id_col).alias("id"), *(document_digest(id_col, text_col) if digest else []))
    rows = docs.select(F.monotonically_increasing_id().alias("key"), ids.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = rows.select("key", "id", F.lit(0).alias("number"), F.lit(None).cast("long").alias("line"), F.lit(0).alias("chars"), F.lit(None).cast("array<long>").alias("keys")).schema
    lines = written(map_batches(rows, _keyed(max_edits, min_chars), schema), "lines")
    firsts = written(lines.where("number >= 0").groupBy("line").agg(F.min(F.struct("id.id", "key", "number")).alias("first"), F.any_value("keys").alias("keys")), "distinct_lines")

    # lines that meet: rows of one key, one of them at least indexed under it
    keys = firsts.select("line", F.posexplode("keys").alias("nth", "segment")).where("segment != -1").select("segment", (F.col("nth") > max_edits).alias("probe"), "line")
    under = Window.partitionBy("segment").orderBy("probe", "line")
    meeting = (keys.withColumn("indexed", ~F.min("probe").over(under)).withColumn("others", F.coalesce(F.lag("line").over(under), F.lead("line").over(under)))
               .where("indexed and others is not null").select("segment", "line").distinct())
    meeting = written(meeting, "meeting_lines")
    texts = map_batches(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), _texts_of(filter_of(meeting, "line", _FILTER_BITS), min_chars), "line long, codes binary")
    texts = written(texts.join(meeting.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.any_value("codes").alias("codes")).join(firsts.select("line", "first"), "line"), "line_texts")
    work = pairs_of_blocks(meeting, "segment", "line", _GROUP).select("work", "line").join(texts, "line")
    work = work.repartition("work").sortWithinPartitions("work", "first").select("work", "line", "codes")
    near = map_batches(work, _earlier(max_edits), "line long, near long").groupBy("line").agg(F.min("near").alias("near"))
    near = near.join(firsts.select(F.col("line").alias("near"), F.col("first.id").alias("near_id")), "near").select("line", "near_id")
    near = written(near, "near_lines")

    # keys are read from what was written: computed a second time, they could differ
    held = (lines.where("number >= 0").select("key", "id", "number", "line", (F.col("chars") >= min_chars).alias("long"))
            .join(firsts.select("line", "first"), "line").join(near.withColumn("is_near", F.lit(True)), "line", "left"))
    held = held.unionByName(lines.where("number < 0").select("key", "id", "number"), allowMissingColumns=True)
    exact = (F.col("first.key") != F.col("key")) | (F.col("first.number") != F.col("number"))
    again = F.when(F.col("line").isNotNull(), exact | F.col("is_near").isNotNull())
    found = held.groupBy("key").agg(
        F.any_value("id").alias("id"), F.count("line").alias("n_lines"), (F.every(again) & F.some("long")).alias("emptied"),
        F.sort_array(F.collect_list(F.when(exact, F.col("number")))).alias("repeated"),
        F.sort_array(F.collect_list(F.when(~exact & F.col("is_near"), F.col("number")))).alias("near_repeated"),
        F.sort_array(F.collect_set(F.when(exact, F.col("first.id")).when(F.col("is_near"), F.col("near_id")))).alias("earlier_docs"))
    return found.select(F.col("id.id").alias(id_col), "n_lines", "repeated", "near_repeated", "earlier_docs",
                        F.coalesce("emptied", F.lit(False)).alias("emptied"), *(["id.d1", "id.d2"] if digest else []))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` without the lines of `min_chars` or more found by `find_repeated_lines`, and without documents that have nothing of their own.

    Shorter lines, such as a closing bracket or a refrain, belong to their text and stay,
    unless all lines of the document are repeated.
    Options are those of `find_repeated_lines`. Texts without repeated lines stay exactly as they are,
    null and empty ones too. Rows equal in id and text come once.
    """
    found = find_repeated_lines(docs, min_chars=min_chars, id_col=id_col, text_col=text_col, digest=True, **options)
    # equal rows share their digests; the first of them has kept most
    gone = found.select("d1", "d2", F.struct(F.size("repeated").alias("n"), F.array_union("repeated", "near_repeated").alias("lines"), "emptied").alias("found"))
    gone = gone.groupBy("d1", "d2").agg(F.min("found").alias("found")).where("size(found.lines) > 0")
    rows = distinct_documents(docs, id_col, text_col).join(gone, ["d1", "d2"], "left")
    left = F.array_join(F.filter(F.split(F.col("row")[text_col], "\n", -1), lambda x, i: (F.char_length(x) < min_chars) | ~F.array_contains("found.lines", i)), "\n")
    rows = rows.withColumn("left", F.when(F.col("found").isNotNull(), left)).where(r"found is null or (left rlike r'\S' and not found.emptied)")
    text = F.when(F.col("found").isNull(), F.col("row")[text_col]).otherwise(F.col("left"))
    return rows.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
