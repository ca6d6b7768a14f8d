"""SentencePiece encoding and decoding of whole texts through a table of distinct chunks.

Where no piece of the vocabulary reaches across the start of a run of white-space
markers or across a line break, a text can be cut there and every chunk encoded by
itself. Each distinct chunk is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import batches_of, map_batches

#: The character that stands for a space inside pieces.
MARK = "▁"
#: A run of markers with the word after it, a lone run, or a line break.
CHUNKS = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
#: Chunks that a task keeps in its table at a time.
REMEMBERED = 1 << 19


class ChunkTable(dict):
    """Ids of the distinct chunks met lately, as little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any("\n" in p or MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("pieces of this model reach across words; its texts can't be encoded by chunk")
        self.lead = self.processor.encode("\n")
        self.begin, self.end = (np.array([i], "<u4").tobytes() if i >= 0 else b""
                                for i in (self.processor.bos_id(), self.processor.eos_id()))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # after a line break no marker is put in front, so the chunk is encoded as it stands in the text
        ids = self[chunk] = np.array(self.processor.encode("\n" + chunk)[len(self.lead):], "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        return b"".join((self.begin, *map(self.__getitem__, CHUNKS.findall(marked)), self.end))

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def _table(model: bytes) -> ChunkTable:
    return ChunkTable(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Every row of `docs` with `ids_col` (binary): the ids of its whole text, 4 bytes each, little-endian.

    Begin and end ids are included. A null text is encoded as an empty one: these two
    ids alone. Rows stay as they are, repeated ones too; a column that is already
    named `ids_col` is replaced.
    """
    model = _read(model_file)
    rows = docs.drop(ids_col)
    at = rows.columns.index(text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in (part for b in batches for part in batches_of(b, at)):
            ids = pa.array([table.encode(t.as_py() or "") for t in batch.column(at)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_col])

    return map_batches(rows, encoded, rows.withColumn(ids_col, F.lit(b"")).schema)


def decode_ids(rows: DataFrame, model_file: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Every row with `decoded_col`: the text that its ids stand for; null ids give an empty text."""
    model = _read(model_file)
    rows = rows.drop(decoded_col)
    at = rows.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in (part for b in batches for part in batches_of(b, at)):
            texts = pa.array([table.decode(i.as_py() or b"") for i in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, decoded_col])

    return map_batches(rows, decoded, rows.withColumn(decoded_col, F.lit("")).schema)
