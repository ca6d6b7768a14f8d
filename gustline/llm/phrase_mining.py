"""Phrases whose words stand together more often than chance would have it, counted in stripes.

Every prefix of words keys a stripe: a counter of the words that follow it. Tasks build
stripes of their texts, and stripes of one prefix are merged element by element. From
the merged stripes come the extensions of a prefix, the counts of its parts, and the most
frequent phrase that goes on from it or leads to it. Phrases grow word by word: one is counted
only where both its ends, the phrase without its last and without its first word, are frequent
already. Most pairs and triples that are left occur a few times only. They are first counted by
bucket, which takes one short number each, and stripes are built of those in full buckets. A stripe
is kept as rows of (prefix, next word, count), so that one of a very common prefix spreads over
many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.filters import filter_of, may_hold
from gustline.llm.shingles import mixed, prefix_sums, span_hashes
from gustline.llm.tables import batches_of, map_batches, written

UNKNOWN = "und"
#: Bits of the filter by which a task knows frequent phrases.
_FILTER_BITS = 1 << 25
#: Words of the longest phrases counted by bucket first; of longer ones, few have two frequent ends.
_BUCKETED = 3
#: Bytes of text, words hashed and words counted at a time.
_BYTES, _HASHED, _COUNTED = 1 << 19, 1 << 15, 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: What each byte is: 0 part of a word, 1 a blank, 2 the end of a piece. All are ASCII, so UTF-8 texts can be cut there.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _tokens(languages: pa.Array, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts, and start, end, hash, text and piece of each word; equal words of two languages have different hashes."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = _LOWER[(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8))[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    kind = _KIND[raw]
    outside = np.concatenate([[True], kind > 0, [True]])
    first, last = ~outside[1:-1] & outside[:-2], ~outside[1:-1] & outside[2:]
    inside = bounds[(bounds > 0) & (bounds < len(raw))]  # a text's end ends its last word
    first[inside] |= kind[inside] == 0
    last[inside - 1] |= kind[inside - 1] == 0
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    owner = np.searchsorted(bounds, starts, "right") - 1
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _HASHED):
        s, e = starts[at:at + _HASHED], ends[at:at + _HASHED]
        hashes[at:at + _HASHED] = span_hashes(prefix_sums(raw[s[0]:e[-1]]), s - s[0], e - s[0])
    salt = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages.to_pylist())}
    hashes = mixed(hashes ^ np.array([salt[x] for x in languages.to_pylist()], np.uint64)[owner]) if len(starts) else hashes
    return raw, starts, ends, np.maximum(hashes, np.uint64(1)), owner, np.cumsum(kind == 2)[starts] if len(raw) else starts


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (language, text) to (language, number of words, word hashes); a 0 ends each piece."""
    for batch in (part for b in batches for part in batches_of(b, 1, _BYTES)):
        _, _, _, hashes, owner, piece = _tokens(batch.column(0), batch.column(1))
        closes = np.flatnonzero(np.append((piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1]), [True] * (len(owner) > 0))) + 1
        words = np.insert(hashes, closes, 0)
        counts = np.bincount(owner, minlength=batch.num_rows)
        lengths = counts + np.bincount(owner[closes - 1], minlength=batch.num_rows)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(words.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), lists], names=["lang", "n", "words"])


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ids of phrases of one more word."""
    return mixed(prefix * _BASE + word)


def phrase_ids(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The id of the `size` words from each place on, and whether they lie in one piece."""
    ids, whole = words, words != 0
    for i in range(1, size):
        ids, whole = _extended(ids[:-1], words[i:]), whole[:-1] & whole[1:]
    return ids, whole


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (word hashes, language) to distinct words with their language and count."""
    for batch in (part for b in batches for part in batches_of(b, 0, _COUNTED)):
        lists = batch.column(0)
        words = lists.flatten().to_numpy().view(np.uint64)
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        owner = np.searchsorted(lists.offsets.to_numpy() - lists.offsets[0].as_py(), first, "right") - 1
        real = found != 0
        yield pa.RecordBatch.from_arrays([pa.array(found[real].view(np.int64)), batch.column(1).take(pa.array(owner[real])), pa.array(n[real])], names=["next", "lang", "n"])


def _candidates(batches: Iterator[pa.RecordBatch], size: int, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of batches of word hashes, the phrases of `size` words whose ends the filter may hold: all words and parts of one word less, where the phrases begin, and their ids."""
    for batch in (part for b in batches for part in batches_of(b, 0, _COUNTED)):
        words = batch.column(0).flatten().to_numpy().view(np.uint64)
        part, whole = phrase_ids(words, size - 1)
        whole = whole & may_hold(ends, part)
        at = np.flatnonzero(whole[:-1] & whole[1:])
        yield words, part, at, _extended(part[at], words[at + size - 1])


def _buckets(size: int, ends: np.ndarray):
    """Batches of word hashes to counts of the phrases in a bucket, which are those that share the last 32 bits of their id."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, ids in _candidates(batches, size, ends):
            found, n = np.unique(ids.astype(np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(n.astype(np.int32))], names=["bucket", "n"])
    return counted


def _stripes(size: int, ends: np.ndarray, full: np.ndarray | None):
    """Batches of word hashes to stripes of phrases of `size` words, of those in full buckets if these are known: prefix, next word and count, and from three words on the suffix."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, part, at, ids in _candidates(batches, size, ends):
            if full is not None:
                kept = may_hold(full, ids)
                at, ids = at[kept], ids[kept]
            _, first, n = np.unique(ids, return_index=True, return_counts=True)
            at, n = at[first], n.astype(np.int32)
            columns = {"prefix": part[at], "next": words[at + size - 1]} | ({"suffix": part[at + 1]} if size > 2 else {})
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns.values()), pa.array(n)], names=[*columns, "n"])
    return counted


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (prefix, next word, ...) with the id of the phrase that they make."""
    for batch in batches:
        prefix, word = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_extended(prefix, word).view(np.int64))], names=[*batch.schema.names, "id"])


def _texts(known: np.ndarray):
    """Batches of (language, text) to the texts of words whose hash the filter may hold."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in batches_of(b, 1, _BYTES)):
            raw, starts, ends, hashes, _, _ = _tokens(batch.column(0), batch.column(1))
            at = np.flatnonzero(may_hold(known, hashes))
            at = at[np.unique(hashes[at], return_index=True)[1]]
            words = [raw[starts[i]:ends[i]].tobytes().decode() for i in at]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), pa.array(words, pa.string())], names=["word", "text"])
    return found


def _weakest_cut(total: Column) -> Column:
    """`score`, `cut`, `l` and `r` of the place where a phrase falls apart most easily; exact, also beyond 64 bits."""
    score = lambda l, r: F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(17,0)") * total.cast("decimal(17,0)"), l.cast("decimal(19,0)") * r.cast("decimal(19,0)"))
    return F.array_min(F.transform(F.arrays_zip("lefts", "rights"), lambda c, k: F.struct(score(c["lefts"], c["rights"]).alias("score"), k.alias("cut"), c["lefts"].alias("l"), c["rights"].alias("r"))))


def _language_and_text(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _full_buckets(sequences: DataFrame, size: int, ends: np.ndarray, least: int) -> np.ndarray:
    """A filter of the buckets whose phrases have `least` occurrences or more together; no other holds a frequent phrase."""
    buckets = map_batches(sequences.select("words"), _buckets(size, ends), "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n"))
    return filter_of(buckets.where(F.col("n") >= least), "bucket", _FILTER_BITS)


def _scored_phrases(texts: DataFrame, longest: int, least: int, share: int) -> DataFrame:
    """Phrases as `mine_phrases` returns them, but with hashes of their words instead of the text."""
    sequences = written(map_batches(texts, _sequences, "lang string, n long, words array<long>"), "word_sequences")
    totals = sequences.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = map_batches(sequences.select("words", "lang"), _words, "next long, lang string, n long").groupBy("next").agg(F.sum("n").alias("a"), F.any_value("lang").alias("lang")).where(F.col("a") >= least)
    none = F.array().cast("array<long>")
    shorter = written(counts.select(F.col("next").alias("id"), "lang", "a", F.array("next").alias("words"), none.alias("lefts"), none.alias("rights")), "phrases_1")

    found = []
    for size in range(2, longest + 1):
        ends = filter_of(shorter, "id", _FILTER_BITS)
        full = _full_buckets(sequences, size, ends, least) if size <= _BUCKETED else None
        stripes = map_batches(sequences.select("words"), _stripes(size, ends, full), "prefix long, next long, suffix long, n int" if size > 2 else "prefix long, next long, n int")
        suffix = [F.any_value("suffix").alias("suffix")] if size > 2 else []
        merged = stripes.groupBy("prefix", "next").agg(F.sum("n").alias("a"), *suffix).where(F.col("a") >= least)
        merged = merged if size > 2 else merged.withColumn("suffix", F.col("next"))
        merged = map_batches(merged, _identified, "prefix long, next long, a long, suffix long, id long")
        start = shorter.select(F.col("id").alias("prefix"), "lang", "words", "lefts", F.col("a").alias("start_count"))
        end = shorter.select(F.col("id").alias("suffix"), "rights", F.col("a").alias("end_count"))
        phrases = (merged.join(start, "prefix").join(end, "suffix")
                   .select("id", "prefix", "suffix", "lang", "a", F.concat("words", F.array("next")).alias("words"),
                           F.concat("lefts", F.array("start_count")).alias("lefts"), F.concat(F.array("end_count"), "rights").alias("rights")))
        shorter = written(phrases, f"phrases_{size}")
        found.append(shorter)

    candidates = reduce(DataFrame.unionByName, found)
    # what a longer phrase holds, the phrases one word shorter at either end hold too
    longer = candidates.where("size(words) > 2").select(F.explode(F.array_distinct(F.array("prefix", "suffix"))).alias("id"), F.col("a").alias("longer")).groupBy("id").agg(F.max("longer").alias("longer"))
    kept = candidates.join(longer, "id", "left").where(f"longer is null or 100 * longer < {share} * a")
    return written(kept.join(totals, "lang").withColumn("weakest", _weakest_cut(F.col("n"))).select("id", "lang", "words", "a", "weakest.l", "weakest.r", "n", "weakest.score"), "scored_phrases")


def _spelled(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Phrases with their text, for which only the words in them are looked up."""
    words = phrases.select("id", F.posexplode("words").alias("nth", "word"))
    spellings = map_batches(texts, _texts(filter_of(words, "word", _FILTER_BITS)), "word long, text string").groupBy("word").agg(F.any_value("text").alias("text"))
    named = words.join(spellings, "word").groupBy("id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nth", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    return phrases.join(named, "id").select("lang", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, share: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Phrases of 2 to `longest` words with `least` occurrences or more: `lang`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    Words are in lower case (A-Z); a phrase lies within one piece between punctuation marks or
    line breaks. Everything is counted by language (null: `und`), overlaps included: `a`
    the phrase, `n` all words, `l` and `r` the two parts at the cut with the lowest
    score, 1000 * a * n / (l * r) rounded down. A phrase is left out if a longer one that
    holds it has `share` percent of its occurrences. Null and empty texts have no words.
    """
    texts = _language_and_text(docs, text_col, lang_col)
    return _spelled(_scored_phrases(texts, longest, least, share), texts)


def top_phrases(docs: DataFrame, most: int = 2000, longest: int = 5, least: int = 100, share: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `most` best phrases of every language with their `rank`, ties by frequency, then by text; see `mine_phrases`."""
    texts = _language_and_text(docs, text_col, lang_col)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = _scored_phrases(texts, longest, least, share).withColumn("place", F.rank().over(order)).where(F.col("place") <= most)  # with all ties of the last one
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _spelled(written(best, "best_phrases"), texts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
