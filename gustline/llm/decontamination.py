"""Passages of a benchmark that stand in documents, found by winnowing.

Both sides keep the least hash of k adjacent words in every sliding window of them. A
shared span as long as the shortest passage sought therefore leaves a common fingerprint,
wherever it lies. Documents and passages are joined by their fingerprints alone; each hit is
then extended to the whole passage, word by word. Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import written

#: Letters, digits and everything beyond ASCII, once A-Z are lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of which fingerprints are made, unless a sought passage has fewer.
GRAM = 5
#: Words of a stretch. Longer texts are cut into overlapping ones, so that no row grows with its text.
STRETCH = 1 << 15
#: Low bits of a fingerprint that hold its place within a stretch.
_PLACE_BITS = 16


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often a nested function reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in order; none for null."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _least_of(values: Column, width: int) -> Column:
    """The least of each `width` adjacent values, from runs of doubling length."""
    if width == 1:
        return values
    half = 1 << (width - 1).bit_length() - 1  # two runs of this length cover one of `width`
    inner = _least_of(values, half)
    return _let(inner, lambda runs: F.transform(
        F.slice(runs, 1, F.greatest(F.size(runs) - (width - half), F.lit(0))), lambda x, i: F.least(x, F.get(runs, i + (width - half)))))


def fingerprints(words: Column, gram: int, span: int) -> Column:
    """Distinct fingerprints of an array of word hashes: every run of `span` words holds one at least.

    A fingerprint is the hash of `gram` words with their place in its low bits.
    """
    count = F.greatest(F.size(words) - (gram - 1), F.lit(0))
    grams = F.transform(F.slice(words, 1, count), lambda w, i: F.shiftleft(F.xxhash64(w, *(F.get(words, i + j) for j in range(1, gram))), _PLACE_BITS).bitwiseOR(i.cast("long")))
    return F.array_distinct(_least_of(grams, span - gram + 1))


def _as_hash(fingerprint: str) -> Column:
    return F.shiftright(fingerprint, _PLACE_BITS)


def _place(fingerprint: str) -> Column:
    return F.col(fingerprint).bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")


def _passages(benchmark: DataFrame, words: int, item_col: str, text_col: str) -> DataFrame:
    """`item`, `length` and `passage` (word hashes) of every run of `words` words, or of a whole shorter item."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), word_hashes(F.col(text_col)).alias("hashes")).where("size(hashes) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("hashes") - words + 1, F.lit(1)))
    return items.select("item", F.explode(F.transform(starts, lambda s: F.slice("hashes", s, words))).alias("passage")).withColumn("length", F.size("passage")).distinct()


def _covered(spans: Column) -> Column:
    """Number of places within any of the spans (`start`, `length`)."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    def add(state: Column, span: Column) -> Column:
        end = F.greatest(span["start"] + span["length"], state["end"])
        return F.struct((state["n"] + end - F.greatest(span["start"], state["end"])).alias("n"), end.alias("end"))
    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `n_words`, `n_hit` (words within passages of the benchmark) and `items`.

    A passage is any `words` consecutive words of an item; an item of fewer words is one as a
    whole. `items` are the ids, as strings and sorted, of items of which a passage
    stands in the document; repeated ids count once, a null id counts as the string `null`. Null and
    empty texts have no words. Rows are neither merged nor dropped, repeated ones too.
    """
    passages = written(_passages(benchmark, words, item_col, item_text_col), "passages")
    span = passages.agg(F.min("length")).first()[0] or words  # the shortest passage, which fingerprints must not miss
    gram = min(GRAM, span)

    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    at = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH))).alias("at")
    stretches = rows.select("key", "id", F.size("words").cast("long").alias("n_words"), "words", at)
    stretches = written(stretches.withColumn("words", F.slice("words", F.col("at") + 1, STRETCH + words - 1)), "word_stretches")

    # passages that share a beginning share its fingerprint, so a fingerprint stands for few places
    marks = passages.select("length", F.explode(fingerprints(F.slice("passage", 1, span), gram, span)).alias("mark"))
    marks = marks.select(_as_hash("mark").alias("hash"), _place("mark").alias("offset"), "length").distinct()
    held = stretches.select("key", "at", F.explode(fingerprints(F.col("words"), gram, span)).alias("mark"))
    places = (held.select("key", "at", _as_hash("mark").alias("hash"), _place("mark").alias("place")).join(marks, "hash")
              .select("key", "at", (F.col("place") - F.col("offset")).alias("start"), "length").where("start >= 0"))
    places = places.groupBy("key", "at").agg(F.collect_set(F.struct("start", "length")).alias("places"))

    tried = (stretches.select("key", "at", "words").join(places, ["key", "at"])
             .select("key", "at", F.explode(F.transform("places", lambda p: F.struct(p["start"].alias("start"), F.slice("words", p["start"] + 1, p["length"]).alias("passage")))).alias("t")))
    hits = tried.select("key", (F.col("at") + F.col("t.start")).cast("long").alias("start"), "t.passage").join(passages.select("passage", "length").distinct(), "passage")
    hits = written(hits.select("key", "start", F.col("length").cast("long").alias("length"), "passage"), "passage_hits")

    n_hit = hits.groupBy("key").agg(_covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"))
    items = hits.select("key", "passage").distinct().join(passages.select("passage", F.coalesce("item", F.lit("null")).alias("item")), "passage")
    items = items.groupBy("key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (stretches.where("at = 0").select("key", "id", "n_words").join(n_hit.join(items, "key"), "key", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """`docs` without those that hold a passage of the benchmark; ids must be unique and not null. Options are those of `find_contamination`."""
    found = find_contamination(docs, benchmark, id_col=id_col, **options).where("n_hit > 0")
    return docs.join(found.select(id_col), id_col, "left_anti")
