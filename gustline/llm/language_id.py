"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords: letter n-grams within its
words, word ends included, hashed into buckets. Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample of labelled texts. Held-back
texts of the sample calibrate the probabilities and the level under which a prediction
is rejected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import batches_of, map_batches

BUCKETS = 4096
#: Letters in a subword; the space at either end of a word counts as one.
SIZES = (2, 3, 4)
#: Code points worked on at a time, so that memory doesn't follow the length of a text.
SPAN = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x110000):
        if unicodedata.category(ch := chr(c))[0] == "L":
            table[c] = ord(ch.lower()[0])
    return table


def _subwords(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Buckets of the subwords that start in `codes`, by size."""
    blank, mixed = codes == 32, codes.astype(np.uint32)
    hashed = mixed * np.uint32(0x9E3779B1)
    for n in range(2, max(SIZES) + 1):
        m = len(codes) - n + 1
        if m < 1:
            return
        hashed = (hashed[:m] ^ mixed[n - 1:]) * np.uint32(0x01000193)
        hashed ^= hashed >> np.uint32(15)
        inner = np.zeros(m, bool)
        for i in range(1, n - 1):
            inner |= blank[i:i + m]
        if n in SIZES:
            whole = ~inner & ~(blank[:m] & blank[n - 1:]) if n == 2 else ~inner
            yield ((hashed * np.uint32(0x85EBCA6B)) >> np.uint32(20))[whole] % BUCKETS


def subword_counts(text: str) -> np.ndarray:
    """How many subwords of the whole text fall in each bucket; all 0 without a letter."""
    counts = np.zeros(BUCKETS)
    keep = max(SIZES) - 1
    for at in range(0, len(text), SPAN):
        part = text[max(0, at - keep):at + SPAN]
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")]
        edge = [np.array([32], np.uint32)]
        codes = np.concatenate(edge * (at == 0) + [codes] + edge * (at + SPAN >= len(text)))
        for buckets in _subwords(codes):
            counts += np.bincount(buckets, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """`weights`: for each bucket what one subword adds to each language's score; `floor`: the least accepted score."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    floor: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; `und` and 0 for a text without letters."""
        counts = subword_counts(text or "")
        if not self.languages or not (total := counts.sum()):
            return UNKNOWN, 0.0
        p = softmax(counts @ self.weights / total + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(averages: np.ndarray, labels: list[str], dimensions: int = 16, epochs: int = 30, rate: float = 4.0,
        batch: int = 32, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on rows of average subword counts. A fifth of them is held back for calibration.

    The floor is such that at most the share `rejected` of rightly predicted held-back
    texts falls under it, and never above one half.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    rng = np.random.default_rng(seed)
    target = np.searchsorted(np.array(languages), np.array(labels))
    order = rng.permutation(len(labels))
    held, learn = np.split(order, [len(order) // 5])
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    output, bias = rng.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    scale = np.sqrt(BUCKETS)  # averages are small numbers
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs) / 10
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
            x = averages[rows] * scale
            hidden = x @ embedding
            error = softmax(hidden @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embedding -= step * x.T @ back
    weights = scale * embedding @ output
    if not len(held):
        return LanguageModel(languages, weights, bias, 0.0)
    raw, truth = averages[held] @ weights + bias, target[held]
    heats = np.geomspace(0.1, 10, 41)
    loss = [-np.log(softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in heats]
    heat = heats[int(np.argmin(loss))]
    p = softmax(raw / heat)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    floor = min(0.5, float(np.quantile(right, rejected))) if len(right) else 0.0
    return LanguageModel(languages, weights / heat, bias / heat, floor)


def train(docs: DataFrame, sample_rows: int = 4000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on at most about `sample_rows` whole texts of `docs` that have a language and a letter, as many of each language.

    Which texts are taken depends on a hash of the text alone, so a rerun fits the same
    model; equal texts are taken once. Only their average subword counts, of a fixed size
    each, reach the driver.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r.lang: r.texts for r in labelled.groupBy("lang").agg(F.greatest(F.approx_count_distinct(F.xxhash64("text")), F.lit(1)).alias("texts")).collect()}
    if not sizes:
        return fit(np.zeros((0, BUCKETS)), [])
    each = max(1, sample_rows // len(sizes))
    share = F.create_map(*(F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, each / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in batches_of(b, 1)):
            counts = [subword_counts(t.as_py()) for t in batch.column(1)]
            rows = [(c / c.sum()).astype("<f4").tobytes() if c.any() else None for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "average"])

    found = map_batches(chosen, averaged, "lang string, average binary").where("average is not null").toArrow().sort_by([("lang", "ascending"), ("average", "ascending")])
    averages = np.frombuffer(b"".join(found["average"].to_pylist()), "<f4").reshape(-1, BUCKETS)
    return fit(averages, found["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             lang_col: str = "lang_pred", score_col: str = "score", rejected_col: str = "rejected") -> DataFrame:
    """Every row of `docs` with the language of its whole text, the probability and whether it is rejected.

    A null text or one without a letter is `und` with score 0 and rejected; a prediction
    under the model's floor keeps its language and is rejected. A model fitted on nothing
    calls every text `und`. Columns of these names that `docs` has already are replaced.
    """
    rows = docs.drop(lang_col, score_col, rejected_col)
    at = rows.columns.index(text_col)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in batches_of(b, at)):
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                   pa.array([x[0] == UNKNOWN or x[1] < model.floor for x in found], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, lang_col, score_col, rejected_col])

    schema = rows.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0), rejected_col: F.lit(False)}).schema
    return map_batches(rows, identified, schema)
