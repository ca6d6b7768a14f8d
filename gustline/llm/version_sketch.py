"""Fingerprints of documents that tell which passages two versions differ in.

A fingerprint is a row of invertible Bloom lookup tables. Every distinct passage digest is
added to three cells of one table. Subtracting the cells of two versions leaves what only
one of them has. A digest carries its own check, so a cell that holds a single one, with
either sign, gives it away; taking it out of its other cells frees further ones. The number
of tables follows the number of digests, and a table is made larger until all its digests
can be taken out again. So two fingerprints always give the exact difference, without their
texts. Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each third of a table: first try, and what follows on failure.
SIZES = (7, 20)
#: Most digests that share a table on average.
PART = 6
#: One word in so many ends a passage, chosen by its hash: an edit moves no other end.
WORDS = 14


#: Low bits of a digest that check the 36 above them. Sums of all digests of a table fit in a long.
CHECK_BITS = 20


def _check(digest: Column) -> Column:
    return F.hash(F.shiftright(digest, CHECK_BITS)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def with_check(hashes: Column) -> Column:
    """Digests of an array of 64-bit hashes."""
    return F.transform(F.transform(hashes, lambda h: F.shiftleft(F.shiftrightunsigned(h, 28), CHECK_BITS)), lambda d: d + _check(d))


def passage_digests(text: Column) -> Column:
    """Digests of the distinct passages of a text; none for an empty one.

    Passages end at line breaks, after words chosen by their hash, after the first three
    words of the text, and every 16 characters where no white space divides them.
    """
    divided = F.regexp_replace(text, r"\S{16}(?=\S)", "$0\n")
    begun = F.regexp_replace(divided, r"^\s*+(?:\S++\s++){2}\S++", "$0\n")
    words = F.transform(F.split(begun, " ", -1), lambda w: F.when(F.pmod(F.xxhash64(w), F.lit(WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    passages = F.filter(F.split(F.array_join(words, " "), "\n", -1), lambda p: p != "")
    return F.array_distinct(with_check(F.transform(passages, lambda p: F.xxhash64(p))))


def _place(digest: Column, size: int, third: int) -> Column:
    """The cell of a digest within a third of the table."""
    return F.shiftright(digest, CHECK_BITS + 12 * third) % size


def _mask(digest: Column, size: int) -> Column:
    """The cells of a digest as bits of a long; a table has fewer than 64."""
    a, b, c = (F.call_function("shiftleft", F.lit(1 << i * size).cast("long"), _place(digest, size, i).cast("int")) for i in range(3))
    return a.bitwiseOR(b).bitwiseOR(c)


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often a nested function reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda x, y: x + y)


def _cells(digests: Column, size: int) -> Column:
    """3 * `size` cells, each the sum of its digests; one that is to be taken out is negative."""
    third = lambda i: _let(F.transform(digests, lambda d: _place(F.abs(d), size, i)), lambda at: F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(size - 1).cast("long")), lambda cell: _sum(F.filter(digests, lambda d, k: F.get(at, k) == cell))))
    return F.concat(third(0), third(1), third(2))


def sketch(digests: Column, size: int) -> Column:
    """The table of a set of digests: their number, then 3 * `size` cells."""
    return F.concat(F.array(F.size(digests).cast("long")), _cells(digests, size))


def subtract(a: Column, b: Column) -> Column:
    """What is left of table `a` without `b`."""
    return F.zip_with(a, b, lambda x, y: x - y)


def peel(difference: Column, size: int) -> Column:
    """Digests that only the first version has, and negated those that only the second has; null if some can't be recovered.

    Each round takes out all digests that lie alone in a cell. They are the last ones when
    they add up to a whole third.
    """
    state = lambda cells, found, over, solved: F.struct(cells.alias("cells"), found.alias("found"), over.alias("over"), solved.alias("solved"))
    single = lambda d: (d != 0) & (d.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == _check(d))
    alone = lambda cells: F.array_distinct(F.filter(cells, lambda c: single(F.abs(c))))

    def take(s: Column, free: Column) -> Column:
        return _let(_sum(F.slice(s["cells"], 1, size)) == _sum(free), lambda last: _let(last | (F.size(free) == 0), lambda over: state(
            F.when(over, s["cells"]).otherwise(subtract(s["cells"], _cells(free, size))), F.concat(s["found"], free), over, last)))

    start = state(F.slice(difference, 2, 3 * size), F.array().cast("array<bigint>"), F.lit(False), F.lit(False))
    rounds = F.aggregate(F.sequence(F.lit(1), F.lit(size)), start, lambda s, _: F.when(s["over"], s).otherwise(_let(alone(s["cells"]), lambda free: take(s, free))))
    return _let(rounds, lambda s: F.when(s["solved"], s["found"]))


def _frees(digests: Column, size: int) -> Column:
    """Whether all digests can be taken out of a table of this size again."""
    shared = lambda seen, mask: F.struct(seen["once"].bitwiseOR(mask).alias("once"), seen["twice"].bitwiseOR(seen["once"].bitwiseAND(mask)).alias("twice"))
    none = F.struct(F.lit(0).cast("long").alias("once"), F.lit(0).cast("long").alias("twice"))
    single = lambda masks: F.aggregate(masks, none, shared, lambda seen: seen["once"].bitwiseAND(F.bitwise_not(seen["twice"])))
    left = F.aggregate(F.sequence(F.lit(1), F.lit(size)), F.transform(digests, lambda d: _mask(d, size)), lambda masks, _: F.when(F.size(masks) == 0, masks).otherwise(
        _let(single(masks), lambda free: F.filter(masks, lambda m: m.bitwiseAND(free) == 0))))
    return F.size(left) == 0


def _table(digests: Column) -> Column:
    """The smallest table that gives all digests back; if none does, the digests themselves after their negated number."""
    small, large = SIZES
    own = F.concat(F.array(-F.size(digests).cast("long")), digests)
    return F.when(_frees(digests, small), sketch(digests, small)).when(_frees(digests, large), sketch(digests, large)).otherwise(own)


def tables(digests: Column) -> Column:
    """The fingerprint of a set of digests, dealt to tables by their hash.

    The number of tables is a power of two. They are dealt in two steps, so that the work grows
    little faster than the number of digests.
    """
    bits = F.greatest(F.ceil(F.log2(F.size(digests) / PART)), F.lit(0)).cast("int")
    deal = lambda some, n, seed, use: F.transform(F.sequence(F.lit(0), n - 1), lambda part: _let(F.filter(some, lambda d: F.pmod(F.hash(d, F.lit(seed)), n) == part), use))
    power = lambda n: F.call_function("shiftleft", F.lit(1), n.cast("int"))
    return _let(bits, lambda b: F.flatten(deal(digests, power(F.floor(b / 2)), 2, lambda some: deal(some, power(F.ceil(b / 2)), 3, _table))))


def _peeled(table: Column) -> Column:
    """`peel` for a table of either size."""
    small, large = SIZES
    return F.when(F.size(table) == 3 * small + 1, peel(table, small)).otherwise(peel(table, large))


def digests_of(table: Column) -> Column:
    """All digests entered in one table."""
    return F.when(F.get(table, F.lit(0)) < 0, F.slice(table, F.lit(2), F.size(table))).otherwise(_peeled(table))


def difference(a: Column, b: Column) -> Column:
    """Digests that only fingerprint `a` (`added`) or only `b` has (`removed`).

    Tables are subtracted one by one. Where the difference is too large for them, or they
    differ in size, each is emptied by itself, which its size allows.
    """
    plain = lambda x, y: F.concat(F.array_except(x, y), F.transform(F.array_except(y, x), lambda d: -d))
    alike = lambda x, y: (F.size(x) == F.size(y)) & (F.get(x, F.lit(0)) >= 0) & (F.get(y, F.lit(0)) >= 0)
    one = lambda x, y: F.coalesce(F.when(alike(x, y), _let(subtract(x, y), _peeled)), _let(digests_of(x), lambda p: _let(digests_of(y), lambda q: plain(p, q))))
    every = lambda all_tables: F.flatten(F.transform(all_tables, digests_of))
    found = F.when(F.size(a) == F.size(b), F.flatten(F.zip_with(a, b, one))).otherwise(_let(every(a), lambda p: _let(every(b), lambda q: plain(p, q))))
    return _let(found, lambda all_found: F.struct(F.filter(all_found, lambda d: d > 0).alias("added"), F.transform(F.filter(all_found, lambda d: d < 0), lambda d: -d).alias("removed")))


def _entered(all_tables: Column) -> Column:
    """Number of digests in a fingerprint."""
    return _sum(F.transform(all_tables, lambda table: F.abs(F.get(table, F.lit(0)))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the passages behind two fingerprints; 1 for two empty ones."""
    return _let(F.struct(_entered(a).alias("a"), _entered(b).alias("b"), F.size(difference(a, b)["added"]).alias("added")), lambda n: F.when(
        n["b"] + n["added"] == 0, F.lit(1.0)).otherwise((n["a"] - n["added"]) / (n["b"] + n["added"])))


def as_text(all_tables: Column) -> Column:
    """A fingerprint as a string: tables end in `;`, their numbers in `,`; hexadecimal, nothing for 0."""
    return F.array_join(F.transform(all_tables, lambda table: F.array_join(F.transform(table, lambda c: F.when(c == 0, F.lit("")).otherwise(F.hex(c))), ",")), ";")


def from_text(text: Column) -> Column:
    """The fingerprint that `as_text` wrote."""
    number = lambda c: F.when(c == "", F.lit(0).cast("long")).otherwise(F.conv(c, 16, -10).cast("long"))
    return F.transform(F.split(text, ";", -1), lambda table: F.transform(F.split(table, ",", -1), number))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of `text` and `edited`, and how alike that of `text` is to those of `edited` and `next_text`.

    Takes `doc_id` and the three texts (null: empty); returns `doc_id`, `n_chars`,
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next`.
    Rows are neither merged nor dropped; other columns are ignored.
    """
    texts = versions.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "edited", "next_text")))
    digests = texts.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                           *(passage_digests(F.col(c)).alias(c) for c in ("text", "edited", "next_text")))
    prints = digests.select("doc_id", "n_chars", "edited_sha256", *(tables(F.col(c)).alias(c) for c in ("text", "edited", "next_text")))
    return prints.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("text"), F.col("edited")).alias("near_edited"), likeness(F.col("text"), F.col("next_text")).alias("near_next"))
