"""Operators that compare documents with each other, against brute force over small made-up tables."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import line_dedup, mixing, near_duplicates, version_sketch
from gustline.llm.edit_distance import within_distance


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def altered(rng, words, n):
    words = words[:]
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: families of near copies, exact copies, short, long, null and empty texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        rows += [" ".join(altered(rng, base, rng.randint(0, 8))).replace(" a", "\na") for _ in range(rng.randint(1, 12))]
    rows += [None, "", " ", None, "one", "one", "two words", rows[0], rows[0], "z " * 30000]
    return [(i, t, "src", "clash") for i, t in enumerate(rows)]


SCHEMA = "doc_id long, text string, source string, key string"


def test_edit_distance_against_dynamic_program():
    rng = random.Random(1)
    pairs = []
    for _ in range(1500):
        a = [rng.choice("abc") for _ in range(rng.randint(0, 30))]
        b = a[:]
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at:at + rng.randint(0, 1)] = [rng.choice("abc")] * rng.randint(0, 1)
        pairs.append((a, b))
    codes = lambda side: [np.array([ord(c) for c in p[side]], np.uint32) for p in pairs]
    for limit in (1, 2, 3):
        assert within_distance(codes(0), codes(1), limit).tolist() == [edits(a, b) <= limit for a, b in pairs]


def test_near_duplicate_classes_against_all_pairs(spark, documents):
    def bag(text):
        words = (text or "").split()
        found = defaultdict(int)
        for i in range(max(1, len(words) - 4) if words else 0):
            found[tuple(words[i:i + 5])] += 1
        return found
    bags, parent = [bag(t) for _, t, *_ in documents], list(range(len(documents)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, a in enumerate(bags):
        for j in range(i):
            common = sum(min(n, bags[j].get(s, 0)) for s, n in a.items())
            if common and common >= 0.8 * (sum(a.values()) + sum(bags[j].values()) - common):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    docs = spark.createDataFrame(documents, SCHEMA)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: root(i) for i in range(len(documents))}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(len(documents)) if root(i) == i]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_lines_against_all_pairs(spark, documents):
    rng = random.Random(2)
    rows = [r for r in documents if r[1] is None or len(r[1]) < 5000]
    lines = sorted({x for _, t, *_ in rows for x in (t or "").split("\n") if len(x) >= 24})[:40]
    typos = [x[:k] + rng.choice(["", "#", "##"]) + x[k + rng.randint(0, 1):] for x in lines for k in [rng.randrange(len(x))]]
    rows += [(1000 + i, "short\n" + t, None, "clash") for i, t in enumerate(typos)]
    first, seen, expected = {}, [], {}
    for doc, text, *_ in rows:
        exact, near = [], []
        for n, x in enumerate((text or "").split("\n")):
            if x.strip():
                if x in first:
                    exact += [n] if first[x] is None or first[x] != (doc, n) else []
                    continue
                first[x] = (doc, n)
            if len(x) >= 20:
                near += [n] if any(abs(len(x) - len(y)) <= 2 and edits(x, y) <= 2 for y in seen if abs(len(x) - len(y)) <= 2 and (x[:4] == y[:4] or x[-4:] == y[-4:])) else []
                seen.append(x)
        expected[doc] = (exact, near)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.repeated, r.near_repeated) for r in line_dedup.find_repeated_lines(docs).collect()}
    assert found == expected
    assert sum(len(n) for _, n in expected.values()) >= 20
    assert sum("short" == (t or "").split("\n")[n] for doc, t, *_ in rows for n in expected[doc][0]) == len(typos) - 1
    left = line_dedup.remove_repeated_lines(docs.unionByName(docs))
    assert left.columns == docs.columns
    texts = [x for r in left.collect() for x in (r.text or "").split("\n") if len(x) >= 20]
    assert len(texts) == len(set(texts)) == sum(len([x for x in (t or "").split("\n") if len(x) >= 20]) - sum(len(t.split("\n")[i]) >= 20 for i in e) - len(n) for (d, t, *_), (e, n) in zip(rows, expected.values()))


def test_repeated_lines_of_shuffled_input(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = lambda d: sorted(map(tuple, line_dedup.find_repeated_lines(d).collect()))
    assert rows(docs) == rows(docs.repartition(13, "doc_id")) and len(rows(docs.limit(0))) == 0


def test_only_documents_without_text_left_are_removed(spark):
    a, b = "this line stands in several documents", "and so does this other one, word for word"
    short = "\nrefrain"
    rows = [(1, f"{a}\n{b}{short}"), (7, f"{a}\n{b}{short}"), (2, f"{a}\nown verse\n{b}\n\nits end"), (3, f"{b}\n \n{a}\n"), (4, "tiny"), (5, " "), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {1: rows[0][1], 2: "own verse\n\nits end", 4: "tiny", 5: " ", 6: None}
    assert [r.doc_id for r in line_dedup.find_repeated_lines(docs).where("emptied").orderBy("doc_id").collect()] == [3, 7]


def highest_quotients(claims, blocks):
    seats = [0] * len(claims)
    for _ in range(blocks):
        seats[max(range(len(claims)), key=lambda i: (claims[i] / (2 * seats[i] + 1), -i))] += 1
    return seats


def test_apportionment_against_one_block_at_a_time(spark):
    rng = random.Random(4)
    cases = [([rng.randint(0, 1000) for _ in range(rng.randint(1, 9))], rng.randint(0, 60)) for _ in range(60)]
    cases += [([0], 5), ([0, 0, 0], 9)]
    rows = [(g, p, float(c), blocks) for g, (claims, blocks) in enumerate(cases) for p, c in enumerate(claims)]
    found = mixing.apportion(spark.createDataFrame(rows, "g int, p int, claim double, blocks long"), "g", "p", "claim", "blocks")
    by_group = defaultdict(dict)
    for r in found.collect():
        by_group[r.g][r.p] = r.quota
    for g, (claims, blocks) in enumerate(cases):
        assert [by_group[g][p] for p in range(len(claims))] == (highest_quotients(claims, blocks) if any(claims) else [0] * len(claims)), (claims, blocks)


def test_sources_without_words_are_mixed_in(spark):
    rows = [(i, "some words of a text", "a", "clash") for i in range(50)] + [(60 + i, t, "b", "clash") for i, t in enumerate([None, "", " "])]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.taken for r in mixing.mix_sized(docs).collect()} == {i: 5 * (i < 50) for i, *_ in rows}
    assert {r.taken for r in mixing.mix_sized(docs.where("source = 'b'")).collect()} == {0}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, None if i % 50 == 0 else " ".join(f"w{i}_{k}" for k in range(rng.randint(0, 90))), rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs).select("row.doc_id", "row.source", "size", "target", "taken").collect()
    again = mixing.plan_mix(docs.repartition(5)).select("row.doc_id", "taken").collect()
    assert {r.doc_id: r.taken for r in plan} == {r.doc_id: r.taken for r in again} and len(plan) == len(rows)
    taken, target = defaultdict(int), {}
    for r in plan:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.text in rows[r.doc_id][1]
    assert {r.doc_id: r.taken for r in plan if r.taken} == dict(words)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_sketches_recover_the_difference_of_sets(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(60):
        common = [rng.getrandbits(63) for _ in range(rng.choice([0, 3, 40]))]
        rows.append((common + [rng.getrandbits(63) for _ in range(rng.randint(0, 9))], common + [rng.getrandbits(63) for _ in range(rng.choice([0, 2, 60]))]))
    sets = spark.createDataFrame(rows, "a array<long>, b array<long>").select(*(version_sketch.with_check(F.col(c)).alias(c) for c in "ab"))
    out = sets.withColumns({"s": version_sketch.tables(F.col("a")), "t": version_sketch.tables(F.col("b"))})
    out = out.select("a", "b", version_sketch.difference(F.col("s"), F.col("t")).alias("d"), *(F.flatten(F.transform(c, version_sketch.digests_of)).alias(c) for c in "st"))
    for r in out.collect():
        assert (set(r.d.added), set(r.d.removed)) == (set(r.a) - set(r.b), set(r.b) - set(r.a))
        assert (sorted(r.s), sorted(r.t)) == (sorted(r.a), sorted(r.b))
    one = version_sketch.peel(version_sketch.subtract(version_sketch.sketch(F.col("a"), 20), version_sketch.sketch(F.col("b"), 20)), 20)
    few = sets.select(F.slice("a", 1, 3).alias("a"), F.concat(F.slice("a", 3, 1), F.slice("b", -1, 1)).alias("b")).where("size(a) = 3 and size(b) = 2 and a[2] != b[1]")
    few = few.select("a", "b", one.alias("d")).collect()
    assert few and all(sorted(r.d) == sorted([*r.a[:2], -r.b[1]]) for r in few)


def test_likeness_follows_from_the_fingerprints_alone(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(n))
    texts = [prose(n) for n in (1, 3, 20, 20, 25, 60, 400, 9000)] + ["", None, "same " * 500, "\u6f22\u5b57" * 40, "x" * 5000, "\n\n", " \t "]
    texts += texts[:3]
    edit = lambda text: text[:len(text) - len(text) // 3] + "Z" * (len(text) // 3)
    rows = [(i, text, text and edit(text), texts[i - 1], "kept out") for i, text in enumerate(texts)]
    versions = spark.createDataFrame(rows, "doc_id int, text string, edited string, next_text string, fingerprint string")
    found = version_sketch.fingerprint_versions(versions)
    sets = {r.doc_id: [set(x) for x in r[1:]] for r in versions.select("doc_id", *(
        version_sketch.passage_digests(F.coalesce(c, F.lit(""))).alias(c) for c in ("text", "edited", "next_text"))).collect()}
    alike = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    a, b = (version_sketch.from_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint"))
    result = found.withColumn("again", version_sketch.likeness(a, b)).collect()
    assert len(result) == len(texts)
    for r in result:
        own, edited, following = sets[r.doc_id]
        assert r.near_edited == r.again == pytest.approx(alike(own, edited))
        assert r.near_next == pytest.approx(alike(own, following))
        assert r.n_chars == len(texts[r.doc_id] or "")
        if len((texts[r.doc_id] or "").split()) >= 20:
            assert r.near_edited > 0
    prints = {r.doc_id: r.fingerprint for r in result}
    assert all(prints[i] == prints[j] for i in prints for j in prints if (texts[i] or "") == (texts[j] or ""))
    assert version_sketch.fingerprint_versions(versions.limit(0)).count() == 0
