"""Token counts of texts under a byte-level BPE vocabulary, without producing identifiers.

A text is cut into pieces that merges never cross. In each piece the adjacent pair
of lowest rank is merged until none is left; a linked list holds the symbols and a
heap the pairs. The count is the number of initial symbols minus the merges made.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import map_batches

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces whose counts a task remembers at a time.
REMEMBERED = 1 << 19


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file.

    Printable bytes stand for themselves, the others take the code points from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def count_after_merging(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left when the lowest-ranked adjacent pair is merged, the leftmost first, until none has a rank."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, (left, right) = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (rank := ranks.get(pair := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, pair))
        if (h := before[i]) >= 0 and (rank := ranks.get(pair := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, pair))
    return n - merges


class TokenCounter(dict):
    """Counts tokens of texts; as a mapping, the token counts of the pieces met lately."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        spec = json.loads(vocabulary)
        merges = spec["model"]["merges"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(merges)}
        self.symbols = byte_symbols()
        added = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[piece] = count_after_merging([self.symbols[b] for b in piece.encode()], self.ranks)
        return count

    def count(self, text: str) -> int:
        if self.added is None:
            return sum(map(self.__getitem__, PIECES.findall(text)))
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text: `id_col`, `n_bytes`, `n_tokens`, `over_limit`.

    `vocabulary_file` is a byte-level BPE vocabulary in JSON; it is read once here and
    travels to the tasks. A string of an added token inside a text counts as that one
    token. A null text counts as an empty one: 0 bytes, 0 tokens. Rows are neither
    merged nor dropped, other columns are ignored, and an empty table gives an empty one.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                 pa.array([counter.count(t.as_py()) for t in texts], pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"])

    schema = rows.select(F.col(id_col), F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return map_batches(rows, counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)
