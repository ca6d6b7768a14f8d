"""Phrases against a count of every run of words. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from gustline.llm import phrase_mining


def expected(docs, least, most, longest=5):
    totals, counts = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(b >= a and inside(q) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases_equal_a_count_of_all_runs(spark):
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "a", "é", "É", "new", "york", "City", "x"]
    sentence = lambda: rng.choice(["New York City of the a", " ".join(rng.choices(vocabulary, k=rng.randint(1, 9))), "a a a a a a a"])
    docs = [(rng.choice([". ", "\n", "\t", " ", ",", "\x0b"]).join(sentence() for _ in range(rng.randint(1, 12))), rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(300)]
    docs += [(None, "en"), ("", "en"), (" .. ", "fr"), ("word " * 20000, "en"), docs[0], docs[0]]
    frame = spark.createDataFrame([(*d, 1, "clash") for d in docs], "text string, lang string, n long, words string")
    for least, most in ((20, 40), (3, 2000)):
        found = phrase_mining.top_phrases(frame, least=least, most=most)
        assert sorted(map(tuple, found.collect())) == expected(docs, least, most)
    assert phrase_mining.top_phrases(frame.limit(0)).count() == 0


def test_rare_phrases_are_not_shuffled_with_their_words(spark, monkeypatch):
    made, stripes = {}, phrase_mining._stripes
    monkeypatch.setattr(phrase_mining, "_stripes", lambda size, *known: made.setdefault(size, stripes(size, *known)))
    docs = spark.createDataFrame([("often met", "en")] * 20 + [(f"often rare{i}", "en") for i in range(19)] + [(None, None)], "text string, lang string")
    assert [r.phrase for r in phrase_mining.top_phrases(docs, least=20).collect()] == ["often met"]
    text = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["often met often rare1 met"]})
    words = [b.select(["words"]) for b in phrase_mining._sequences(iter([text]))]
    assert sum(b.num_rows for b in made[2](iter(words))) == 1  # neither the rare word nor the rare pair "met often"


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, left, right = 3 * 10 ** 12 + 7, 9 * 10 ** 13 + 1, 4 * 10 ** 12 + 1, 5 * 10 ** 12 + 3
    row = spark.createDataFrame([(a, n, [left], [right])], "a long, n long, lefts array<long>, rights array<long>")
    assert row.select(phrase_mining._weakest_cut(row.n).alias("w")).first().w.score == 1000 * a * n // (left * right)
