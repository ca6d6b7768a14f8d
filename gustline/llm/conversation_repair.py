"""Repair of conversations whose turns don't alternate, by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. The grammar is in Chomsky normal form: a symbol is what leads from one state
of a conversation to another, and is made of two such symbols that meet in a state between.
For every span of turns and every symbol a cell holds the cheapest edits, the first
in the alphabet among equally cheap ones. Spans are combined bottom-up by length. Cells are
closed under insertion, so an inserted turn needs no span of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.tables import map_batches, written

#: Costs of edits. A truncated turn that stays costs `TRUNCATED` more.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: States of a conversation: at its start, after a system, a user and an assistant turn; and the turns that lead on.
STATES = range(4)
TURNS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
#: States in which a conversation may end.
SOUND = (0, 3)
#: Turns parsed as one span, and turns of a conversation that one task parses.
_SPAN, _BLOCK = 8, 512

Cell = dict[tuple[int, int], tuple[int, str]]


def _best(cells: list[Cell]) -> Cell:
    """Per symbol the cheapest edits, the first in the alphabet if equally cheap."""
    out: Cell = {}
    for cell in cells:
        for symbol, edits in cell.items():
            if symbol not in out or edits < out[symbol]:
                out[symbol] = edits
    return out


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans: symbols that meet in a state."""
    out: Cell = {}
    for (a, b), (cost, audit) in left.items():
        for c in STATES:
            if then := right.get((b, c)):
                edits = (cost + then[0], audit + then[1])
                if (a, c) not in out or edits < out[a, c]:
                    out[a, c] = edits
    return out


def _insertions() -> Cell:
    """What inserted turns alone lead to: the closure over spans without turns."""
    one = {step: (INSERT, "I") for role in "ua" for step in TURNS[role]}
    cell = {(s, s): (0, "") for s in STATES}
    while (more := _best([cell, _joined(cell, one)])) != cell:
        cell = more
    return cell


INSERTED = _insertions()


def turn_cell(role: str, fault: str | None) -> Cell:
    """The cell of a single turn, given the initial of its role and its fault."""
    options = [{(s, s): (DELETE, "D") for s in STATES}]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED * (fault == "truncated")
        options += [{step: (extra, "K") for step in TURNS.get(role, [])}]
        options += [{step: (REROLE + extra, "R") for r in "ua" for step in TURNS[r]}]
    return _joined(_joined(INSERTED, _best(options)), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span from those of its parts, span by span, shorter ones first.

    Symbols are pairs of states, so a long row of parts can be parsed in groups, and the groups
    as parts again: no derivation is lost where groups meet.
    """
    while len(cells) > _SPAN:
        cells = [parse(cells[i:i + _SPAN]) for i in range(0, len(cells), _SPAN)]
    spans = {1: cells}
    for length in range(2, len(cells) + 1):
        spans[length] = [_best([_joined(spans[k][i], spans[length - k][i + k]) for k in range(1, length)]) for i in range(len(cells) - length + 1)]
    return spans[len(cells)][0]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _parts(items: Iterator, size: int) -> Iterator[list]:
    part = []
    for item in items:
        part.append(item)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


_SYMBOLS = list(product(STATES, STATES))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conversation, block, role, fault) in order to the cells of blocks."""
    known = {}
    def cells():
        for (key, block), rows in groupby(_rows(batches), lambda r: r[:2]):
            turns = [r[2:] for r in rows]
            for t in turns:
                if t not in known:
                    known[t] = turn_cell(*t)
            cell = parse([known[t] for t in turns])
            yield key, block, [cell.get(s, (None, None))[0] for s in _SYMBOLS], [cell.get(s, (None, None))[1] for s in _SYMBOLS]
    for part in _parts(cells(), 1000):
        key, block, costs, audits = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(block, pa.int64()), pa.array(costs, pa.list_(pa.int64())), pa.array(audits, pa.list_(pa.string()))], names=["key", "block", "costs", "audits"])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of blocks in order to the cheapest edits of each conversation."""
    def plans():
        for key, rows in groupby(_rows(batches), lambda r: r[0]):
            cell = parse([{s: (c, a) for s, c, a in zip(_SYMBOLS, costs, audits) if c is not None} for _, _, costs, audits in rows])
            yield key, *min(cell[0, end] for end in SOUND)
    for part in _parts(plans(), 1000):
        key, cost, audit = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(cost, pa.int64()), pa.array(audit)], names=["key", "cost", "audit"])


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations to the turns they leave: place, number of the original turn and new role, if any."""
    for key, audit in _rows(batches):
        edits = np.frombuffer(audit.encode(), np.uint8)
        stays, inserted = edits != ord("D"), edits == ord("I")
        number = np.cumsum(~inserted)[stays]
        place = np.arange(stays.sum())
        # an odd number of turns starts with a system turn; the others alternate
        role = np.where((place + len(place)) % 2 == 0, "user", "assistant")
        given = edits[stays] != ord("K")
        yield pa.RecordBatch.from_arrays([pa.array([key] * len(place), pa.string()), pa.array(place), pa.array(number, mask=inserted[stays]), pa.array(role.tolist(), pa.string(), mask=~given)], names=["key", "place", "number", "new_role"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of conversations in order to one digest each, of the lines joined by line breaks."""
    def digests():
        for key, rows in groupby(_rows(batches), lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, line) in enumerate(rows):
                digest.update(b"\n" * (i > 0) + line.encode())
            yield key, digest.hexdigest()
    for part in _parts(digests(), 1000):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*part)], names=["key", "digest"])


def _in_order(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def _faults(turns: DataFrame, id_col: str) -> DataFrame:
    """Turns with `key` of their conversation, `number` in it from 1, `fault`, and what the counts need."""
    blank = r"[\x20\x09-\x0D]"
    rows = turns.select(F.to_json(F.struct(F.col(id_col).alias("id"))).alias("key"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    rows = rows.select("*", F.row_number().over(order).cast("long").alias("number"), initial.alias("initial"), F.concat(F.lag(initial).over(order), initial).alias("pair"),
                       F.coalesce(F.lag("turn").over(order) != F.col("turn"), F.col("turn").isNotNull()).alias("new_turn"))
    rows = written(rows.withColumn("same", F.sha2(F.to_json(F.struct("role", "text")), 256)), "ordered_turns")
    firsts = rows.groupBy("key", "same").agg(F.min("number").alias("number")).select("key", "number", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(blank.replace("[", "[^", 1)), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?]{blank}*\z"), "truncated"))
    return written(rows.join(firsts, ["key", "number"], "left").withColumn("fault", fault).drop("same", "first"), "turn_faults")


def _repair_plans(rows: DataFrame) -> DataFrame:
    """`key`, `cost` and `audit` of each conversation."""
    blocks = rows.select("key", F.floor((F.col("number") - 1) / _BLOCK).alias("block"), "number", "initial", "fault")
    blocks = _in_order(blocks, ["key", "block"], "number").select("key", "block", "initial", "fault")
    cells = map_batches(blocks, _blocks, "key string, block long, costs array<long>, audits array<string>")
    return written(map_batches(_in_order(cells, ["key"], "block"), _plans, "key string, cost long, audit string"), "repair_plans")


def _repaired(rows: DataFrame, plans: DataFrame) -> DataFrame:
    left = map_batches(plans.select("key", "audit"), _outcomes, "key string, place long, number long, new_role string")
    return (left.join(rows.select("key", "number", "role", "text"), ["key", "number"], "left")
            .select("key", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def _conversation(key: Column, turns: DataFrame, id_col: str) -> Column:
    return F.from_json(key, turns.select(F.col(id_col).alias("id")).schema)["id"]


def repair_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: `id_col`, `turn` (from 0), `role` and `text`.

    Takes `id_col`, `turn`, `role` and `text`; see `repair_conversations`. Turns that had to be
    inserted have an empty text. Conversations of which nothing is left have no row.
    """
    rows = _faults(turns, id_col)
    return _repaired(rows, _repair_plans(rows)).select(_conversation(F.col("key"), turns, id_col).alias(id_col), F.col("place").alias("turn"), "role", "text")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a digest of the repaired turns.

    Turns are taken in order of `turn`, nulls first, then role and text. `gaps` counts the numbers
    missing between them. A turn's first fault counts: `blank`, `duplicate` (role and text
    stood earlier) or `truncated` (no full stop at the end); the first two must be
    deleted. `illegal` counts neighbours whose roles can't follow each other. `audit`
    has an initial for every edit in order: Keep, Rerole, Delete, Insert. `repaired_sha256` digests
    the lines `role:text`. A null role or text counts as empty, a null id as a conversation of its
    own. Ids in `conversations` that have no turns get zeros and an empty audit.
    """
    rows = _faults(turns, id_col)
    plans = _repair_plans(rows)
    of = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    counts = rows.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"), of("blank"), of("duplicate"), of("truncated"),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    lines = _repaired(rows, plans).select("key", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = map_batches(_in_order(lines, ["key"], "place").select("key", "line"), _digests, "key string, digest string")
    found = counts.join(plans, "key").join(digests, "key", "left")
    if conversations is not None:
        ids = conversations.select(F.to_json(F.struct(F.col(id_col).alias("id"))).alias("key")).distinct()
        found = ids.join(found, "key", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(_conversation(F.col("key"), turns, id_col).alias(id_col), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
