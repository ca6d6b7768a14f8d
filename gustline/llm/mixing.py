"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of words.

Every source gets a target of words. The mix is cut into blocks of equal size, and the
blocks go to the sources, then to the shards of each source, by highest quotients. A
shard lays its documents end to end in seeded order and gives as many blocks as its
quota says from a seeded block on, starting over where the quota exceeds its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.tables import WORD, word_count, written

#: A word with the white space before it.
_SPACED_WORD = r"[\x20\x09-\x0D]*" + WORD


def water_level_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """`target` for each source: all words shared by `weight`, none above `max_repeats` times its `source_size`.

    What a source can't take is shared among the others by weight. That is one level of
    words per weight for all sources under their caps: the highest that results from
    counting the sources with the least cap per weight as full, one after another.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    cap = max_repeats * F.col("source_size")
    full = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight"))).drop("level"))


def apportion(parties: DataFrame, group: str, party: str, claim: str, blocks: str) -> DataFrame:
    """Sainte-Laguë: `group`, `party`, `quota`, where `blocks` (one value per group) go to the highest quotients claim / (2s - 1).

    A divisor a little too large gives each party blocks that are surely its own, one a
    little too small those it may get at most; only the quotients between are ranked,
    two for each party on average. Ties go to the lower `party`; where all claims are 0,
    nobody gets a block.
    """
    whole = Window.partitionBy(group)
    half = F.count(F.lit(1)).over(whole) / 2
    share = F.try_divide(F.col(claim).cast("double"), F.sum(claim).over(whole))  # null where nothing is claimed
    rows = (parties.withColumn("sure", F.greatest(F.lit(0.0), F.coalesce(F.ceil(share * F.greatest(F.col(blocks) - half, F.lit(0.0)) - 0.5), F.lit(0))).cast("long"))
            .withColumn("most", F.coalesce(F.floor(share * (F.col(blocks) + half) + 0.5), F.lit(0)).cast("long"))
            .withColumn("open", F.col(blocks) - F.sum("sure").over(whole))
            .withColumn("s", F.explode_outer(F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most"))))))
    by_quotient = whole.orderBy((F.col(claim) / (2 * F.col("s") - 1)).desc_nulls_last(), party)
    return (rows.withColumn("won", (F.col("s").isNotNull() & (F.row_number().over(by_quotient) <= F.col("open"))).cast("long"))
            .groupBy(group, party).agg((F.first("sure") + F.sum("won")).alias("quota")))


def _overlap(start: Column, end: Column) -> Column:
    """First word (from 0) and number of words that a document laid at `first` has between `start` and `end`."""
    a, b = F.greatest(F.col("first"), start), F.least(F.col("first") + F.col("size"), end)
    return F.struct((a - F.col("first")).alias("skip"), F.greatest(b - a, F.lit(0)).alias("n"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = 16,
             shard_words: int = 1 << 20, seed: int = 17, size: Column | None = None, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mix takes of every document: `row` (the document), `size`, `source_size`, `target`, `taken`, `pieces`.

    Sources in code point order, null last, have `weights` in turn and share as many words
    as there are. `size` is in words, unless given otherwise. `pieces` lists what is taken:
    words to skip and words to take, once for each repeat. No document is taken more than
    `max_repeats` times; null and empty texts have size 0 and are never taken. Shards hold
    about `shard_words`, however large a source is. Reruns take the same; documents with
    equal ids and sizes are interchangeable.
    """
    size = word_count(F.col(text_col)) if size is None else size
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40))
    sizes = written(docs.select(F.col(source_col).cast("string").alias("source"), size.cast("long").alias("size"), draw.alias("draw")), "mix_sizes")

    n, turn = len(weights), Window.orderBy(F.col("source").isNull(), "source")
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(turn))
               .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") - 1) % n + 1))
               .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long")))
    sources = water_level_targets(sources, max_repeats).withColumn("everything", F.lit(1)).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"))
    sources = written(sources.join(apportion(sources, "everything", "source_no", "target", "blocks").select("source_no", "quota"), "source_no"), "mix_sources")

    ours = sources.select(F.col("source").alias("its_source"), "source_no", "source_size", "target", "shards", F.col("quota").alias("source_quota"))
    shard = F.pmod("draw", "shards").alias("shard")
    shards = (sizes.join(ours, sizes.source.eqNullSafe(ours.its_source)).groupBy("source_no", shard)
              .agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota")))
    shards = written(shards.join(apportion(shards, "source_no", "shard", "shard_size", "source_quota"), ["source_no", "shard"]), "mix_shards")

    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"), size.cast("long").alias("size"), draw.alias("draw"))
    rows = rows.join(ours, rows.source.eqNullSafe(ours.its_source)).withColumn("shard", F.pmod("draw", "shards"))
    rows = rows.join(shards.select("source_no", "shard", "shard_size", "quota"), ["source_no", "shard"])
    laid = Window.partitionBy("source_no", "shard").orderBy("draw", F.col("row")[id_col], "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = F.greatest(F.lit(1), F.round(F.col("shard_size") / block_words)).cast("long")
    edge = lambda block: F.floor(block * F.col("shard_size") / F.col("own_blocks"))
    return (rows.withColumn("first", F.sum("size").over(laid) - F.col("size")).withColumn("own_blocks", blocks)
            .withColumn("quota", F.least("quota", max_repeats * F.col("own_blocks")))
            .withColumn("begin", F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), "own_blocks"))
            .withColumn("from", edge(F.col("begin"))).withColumn("to", edge(F.col("begin") + F.col("quota") % F.col("own_blocks")))
            .withColumn("pieces", F.filter(F.concat(
                F.array_repeat(F.struct(F.lit(0).cast("long").alias("skip"), F.col("size").alias("n")), F.floor(F.col("quota") / F.col("own_blocks")).cast("int")),
                F.array(_overlap(F.col("from"), F.least("to", "shard_size")), _overlap(F.lit(0).cast("long"), F.col("to") - F.col("shard_size")))),
                lambda p: p["n"] > 0))
            .select("row", "size", "source_size", "target", F.aggregate("pieces", F.lit(0).cast("long"), lambda s, p: s + p["n"]).alias("taken"), "pieces"))


def mix_documents(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself, with the columns of `docs`: a row for each piece taken, whole texts or the words at the edge of a block.

    Options are those of `plan_mix`. Documents that the mix doesn't take are gone;
    repeated ones come once for each repeat.
    """
    text, piece = F.col("row")[text_col], F.col("piece")
    words = F.slice(F.regexp_extract_all(text, F.lit(_SPACED_WORD), F.lit(0)), (piece["skip"] + 1).cast("int"), piece["n"].cast("int"))
    cut = F.when(piece["n"] == F.col("size"), text).otherwise(F.regexp_replace(F.array_join(words, ""), r"^[\x20\x09-\x0D]+", ""))
    taken = plan_mix(docs, text_col=text_col, **options).select("row", "size", F.explode("pieces").alias("piece")).withColumn("cut", cut)
    return taken.select(*(F.col("cut").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def mix_sized(docs: DataFrame) -> DataFrame:
    """Per document `doc_id`, `size`, `source_size`, `target` and `taken`, the words the mix takes of it."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_words")
    return plan_mix(sized, size=F.col("size")).select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")
