"""Classes of near-duplicate texts: DartMinHash signatures, banded joins and an exact check.

A text is a weighted set of word shingles, the weight being how often each occurs.
Darts, fixed by hashes of the shingle alone, fall on the region that its weight spans,
in order of rank. Each dart also names a coordinate, and the earliest dart of each
coordinate is kept. Two texts agree in a coordinate with the probability of their
weighted Jaccard similarity. About `k log k` darts are thrown per text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.shingles import mixed, shingle_hashes
from gustline.llm.groups import pairs_of_blocks, sorted_groups
from gustline.llm.tables import batches_of, distinct_documents, document_digest, map_batches, written

BANDS, BAND_ROWS = 28, 7
#: Bytes of text and shingles that a task works on at a time.
_BYTES, _BLOCK = 1 << 20, 1 << 17
#: Texts compared with each other in one piece of work.
_GROUP = 1000


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    """Signatures (n x coordinates) of n weighted sets; `owner` says to which set an element belongs.

    The weight axis is cut into regions [0, 1), [1, 2), [2, 4), ...; in each region of an
    element darts arrive with its width as rate, so the next rank is a sum of exponential
    steps. A set stops at the rank under which about k (log k + 3) of its darts lie, or at
    double that as long as a coordinate has none. Sets without elements get zeros.
    """
    signature = np.zeros((n, coordinates), np.uint64)
    total = np.bincount(owner, weights, n)
    until = coordinates * (np.log(coordinates) + 3) / np.maximum(total, 1e-300)
    regions = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    element = np.repeat(np.arange(len(elements)), regions)
    level = np.arange(len(element)) - np.repeat(np.cumsum(regions) - regions, regions)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.where(level > 0, low, 1)
    seed = mixed(elements[element] + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    limit, belongs = weights[element], owner[element]
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[belongs])
        state, rank, darts = seed[live], np.zeros(len(live)), []
        while len(live):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(_uniform(state)) / width[live]
            near = rank < until[belongs[live]]
            live, state, rank = live[near], state[near], rank[near]
            place = mixed(state ^ np.uint64(0xA0761D6478BD642F))
            hit = low[live] + width[live] * (1 - _uniform(place)) < limit[live]
            slot = belongs[live][hit] * coordinates + (mixed(place[hit]) % np.uint64(coordinates)).astype(np.int64)
            darts.append((rank[hit], slot, state[hit] | np.uint64(1)))
        ranks, slots, names = (np.concatenate(x) for x in zip(*darts))
        latest_first = np.argsort(-ranks, kind="stable")
        signature.reshape(-1)[slots[latest_first]] = names[latest_first]  # the earliest is written last
        todo &= (signature == 0).any(axis=1)
        until = np.where(todo, 2 * until, until)
    return signature


def _occurrences(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, how often each occurs, and a set in which the i-th occurrence of a hash is an element of its own."""
    ordered = np.sort(hashes)
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(ordered)))
    nth = np.arange(len(ordered)) - np.repeat(at, counts)
    return ordered[at], counts, np.where(nth > 0, mixed(ordered + nth.astype(np.uint64)), ordered)


def _sketch(size: int):
    """Batches of (key, id, text) to (key, id, signature hash, band hashes, shingles)."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "id", "same", "bands", "shingles"]
        for batch in (part for b in batches for part in batches_of(b, 2, _BYTES)):
            hashes, ends = shingle_hashes(batch.column(2), size)
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + _BLOCK, "right")) - 1)
                found = [_occurrences(hashes[ends[i]:ends[i + 1]]) for i in range(at, to)]
                owner = np.repeat(np.arange(to - at), [len(x[0]) for x in found])
                signature = dart_signatures(np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]).astype(float), owner, to - at, BANDS * BAND_ROWS)
                bands = np.zeros((to - at, BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    bands = mixed(bands * np.uint64(31) + signature[:, i::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                same = np.zeros(to - at, np.uint64)
                for i in range(BANDS):
                    same = mixed(same * np.uint64(31) + bands[:, i])
                empty = signature[:, 0] == 0
                part = batch.slice(at, to - at)
                shingles = [(x[2] >> np.uint64(32)).astype(np.uint32).view(np.int32) for x in found]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(same.view(np.int64), mask=empty),
                    pa.array([None if e else b for e, b in zip(empty, bands.view(np.int64))], pa.list_(pa.int64())),
                    pa.array(shingles, pa.list_(pa.int32()))], names=names)
                at = to
    return sketched


def similar_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links between sets of at least this Jaccard similarity, enough to connect all that are connected by such links.

    Each set that has been reached is compared, through an index of elements, with all
    that have not; groups of copies are thus found in about one comparison each.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    order = np.argsort(codes, kind="stable")
    held_code, held_by = codes[order], np.repeat(np.arange(n), sizes)[order]
    unseen, links, indexed = np.ones(n, bool), [], n + 1
    for root in range(n):
        reached = [root] if unseen[root] else []
        unseen[root] = False
        while reached and (left := int(unseen.sum())):
            i = reached.pop()
            if left <= indexed // 2 or indexed > n:  # the index keeps only sets that can still be found
                held_code, held_by = held_code[unseen[held_by]], held_by[unseen[held_by]]
                starts, indexed = np.searchsorted(held_code, np.arange(codes.max() + 2)), left
            own = codes[ends[i] - sizes[i]:ends[i]]
            counts = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            common = np.bincount(held_by[at], minlength=n)
            found = np.flatnonzero(unseen & (common >= similarity * (sizes[i] + sizes - common)))
            links += [(i, int(j)) for j in found]
            unseen[found] = False
            reached += found.tolist()
    return links


def _link_groups(similarity: float):
    """Rows (work, key, shingles) sorted by work to links between keys."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in sorted_groups(batches):
            found = similar_links([s.values.to_numpy() for s in sets], similarity)
            yield pa.RecordBatch.from_arrays([pa.array([keys[i].as_py() for i, _ in found], pa.int64()), pa.array([keys[j].as_py() for _, j in found], pa.int64())], names=["a", "b"])
    return linked


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5,
                           id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """One row per document: `id_col`, `class_id` (lowest id of its class), `class_size` and `first`, true for one row of each class.

    Two texts are linked when the weighted Jaccard similarity of their shingles, words in
    lower case, is at least `similarity`; classes are what links connect. Signatures only
    nominate: texts that share a band fall in one candidate group, and all texts of a group
    are compared exactly. A text of fewer words than a shingle is one shingle. Null and
    empty texts are alike to nothing. Repeated rows are copies of each other.
    `digest` adds `d1` and `d2`, which tell documents apart by id and text.
    """
    digests = document_digest(id_col, text_col) if digest else []
    ids = F.struct(F.col(id_col).alias("id"), *digests)
    rows = docs.select(F.monotonically_increasing_id().alias("key"), ids.alias("id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    schema = rows.select("key", "id", F.lit(None).cast("long").alias("same"), F.lit(None).cast("array<long>").alias("bands"), F.lit(None).cast("array<int>").alias("shingles")).schema
    sketches = written(map_batches(rows, _sketch(shingle_words), schema), "sketches")

    # texts with equal signatures are one from here on
    same = written(sketches.where("same is not null").groupBy("same").agg(F.min("key").alias("lead")), "same_signature")
    leads = sketches.join(same.select(F.col("lead").alias("key")), "key", "left_semi")
    bands = leads.select("key", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.min("key").alias("lowest"), F.max("key").alias("highest")).where("highest > lowest").drop("highest"), "shared_bands")
    groups = connected_components(bands.join(shared, "band"), "key", "lowest")
    members = written(groups.select(F.col("node").alias("key"), F.col("root").alias("group")).unionByName(groups.select(F.col("root").alias("key"), F.col("root").alias("group")).distinct()), "candidates")

    work = pairs_of_blocks(members, "group", "key", _GROUP).join(sketches.select("key", "shingles"), "key")
    work = work.select("work", "key", "shingles").repartition("work").sortWithinPartitions("work")
    classes = connected_components(map_batches(work, _link_groups(similarity), "a long, b long"), "a", "b")

    named = sketches.select("key", "id", "same").join(same, "same", "left").withColumn("lead", F.coalesce("lead", "key"))
    named = written(named.join(classes, named.lead == classes.node, "left").select("key", "id", F.coalesce("root", "lead").alias("class")), "class_members")
    heads = written(named.groupBy("class").agg(F.min(F.struct("id.id", "key")).alias("head"), F.count(F.lit(1)).alias("class_size")), "classes")
    return named.join(heads, "class").select(F.col("id.id").alias(id_col), F.col("head.id").alias("class_id"), "class_size",
                                             (F.col("key") == F.col("head.key")).alias("first"), *(["id.d1", "id.d2"] if digest else []))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with one document of each near-duplicate class, the one with the lowest id.

    Texts without words are each a class of their own. Rows equal in id and text come once.
    """
    first = near_duplicate_classes(docs, id_col=id_col, text_col=text_col, digest=True, **options).where("first").select("d1", "d2")
    return distinct_documents(docs, id_col, text_col).join(first, ["d1", "d2"], "left_semi").select("row.*")
