"""Benchmark passages in documents, against a search of every run of words. All texts are made up for the tests."""

import random
import re

import pytest

from gustline.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, length=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - length + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + length]), set()).add("null" if item is None else str(item))
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def found(spark, docs, items):
    frame = spark.createDataFrame([(*d, "clash", "clash") for d in docs], "doc_id long, text string, key string, words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in decontamination.find_contamination(frame, bench).collect()), key=str)


@pytest.mark.parametrize("shortest", [1, 4, 7, 12])
def test_hits_equal_a_search_of_all_runs(spark, shortest):
    rng = random.Random(shortest)
    word = lambda: rng.choice(["a", "b", "c", "É", "x1"]) if rng.random() < 0.5 else f"w{rng.randrange(40)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(shortest, 30)))) for i in range(25)] + [(3, "a b a b a b a b a b a b"), (None, "A-b, c; " * 6), (90, ""), (91, None)]
    texts = []
    for _ in range(60):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items)[1] or ""
            a = rng.randrange(len(passage) + 1)
            words[rng.randint(0, len(words)):0] = passage[a:a + rng.randint(0, 90)].split()
        texts.append(rng.choice([" ", "\n", "... "]).join(words).upper() if rng.random() < 0.2 else " ".join(words))
    docs = [*enumerate(texts), (5, texts[5]), (None, items[0][1]), (70, None), (71, ""), (72, "a b " * 60)]
    assert found(spark, docs, items) == expected(docs, items)


def test_stretches_of_a_long_text_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH", 16)
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(14)]
    text = " ".join(x for i in range(40) for x in [*(f"w{rng.randrange(99)}" for _ in range(rng.randint(0, 9))), *passage[rng.randint(0, 4):]])
    docs, items = [(1, text), (2, "x")], [(1, " ".join(passage))]
    assert found(spark, docs, items) == expected(docs, items)
    assert found(spark, docs, []) == expected(docs, []) and found(spark, [], items) == []
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert [r.doc_id for r in decontamination.remove_contaminated(frame, spark.createDataFrame(items, "item_id long, text string")).collect()] == [2]
