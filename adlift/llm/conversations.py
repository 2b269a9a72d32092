"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns may be kept, given another role, deleted, or
inserted. The cheapest repair comes from interval parsing with a weighted
grammar in Chomsky normal form. Its symbols stand for stretches of a sound
conversation, named by the roles they begin and end with, so its rules are
``XY -> XM NY`` for every allowed pair of neighbours ``MN``. Each span of turns
has one cell per symbol: the least cost and, among equals, the first audit in
ASCII order. Inserted turns close the cells of single turns; longer spans are
combined bottom-up. As the symbols cover every stretch, wherever it is cut, the
two halves of a span give all its cells.

Conversations are cut into segments of bounded length that are parsed by
different tasks; what is combined per conversation is the segments' cells.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlift.llm.common import map_texts
from adlift.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FOLLOWS = ("su", "ua", "au")
# A segment's turns lie in one block of so many rows of the ordered table.
SEGMENT = 1024
SPACE = r"\x20\x09-\x0D"

# The cells of a span: symbol -> (cost, audit). The symbol "" is a span of which nothing is left.
Cells = dict[str, tuple[int, str]]


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    joined: Cells = {}
    for a, (cost_a, audit_a) in left.items():
        for b, (cost_b, audit_b) in right.items():
            if a and b and a[1] + b[0] not in FOLLOWS:
                continue
            symbol = a[0] + b[1] if a and b else a or b
            cell = (cost_a + cost_b, audit_a + audit_b)
            if symbol not in joined or cell < joined[symbol]:
                joined[symbol] = cell
    return joined


def _closed(cells: Cells) -> Cells:
    """The cells with any turns inserted before and after."""
    inserted: Cells = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while True:
        wider = join_spans(join_spans(inserted, cells), inserted)
        if wider == cells:
            return cells
        cells = wider


@lru_cache(maxsize=64)
def turn_cells(role: str, fault: str) -> Cells:
    """One turn's cells, from its role's initial and its fault (``b``lank, ``d``uplicate, ``t``runcated or none)."""
    cells: Cells = {"": (DELETE, "D")}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        cells |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if role in ROLES:
            cells[role * 2] = (extra, "K")
    return _closed(cells)


@lru_cache(maxsize=1 << 14)
def span_cells(roles: str, faults: str) -> Cells:
    """The cells of a span of turns, given by one letter a turn for roles and for faults."""
    spans = [turn_cells(r, f) for r, f in zip(roles, faults, strict=True)]
    while len(spans) > 1:
        pairs = [join_spans(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0] if spans else {"": (0, "")}


def best_repair(segments: list[Cells]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest repair of a conversation from its segments' cells: its cost, and each segment's symbol and audit."""
    # Per symbol of all segments so far: cost, audit, and where the last segment's cell came from.
    paths: list[dict] = [{"": (0, "", "", "")}]
    for cells in segments:
        step: dict = {}
        for a, (cost, audit, *_) in paths[-1].items():
            for b, (more, edits) in cells.items():
                if a and b and a[1] + b[0] not in FOLLOWS:
                    continue
                found = (cost + more, audit + edits, a, b)
                symbol = a[0] + b[1] if a and b else a or b
                if symbol not in step or found < step[symbol]:
                    step[symbol] = found
        paths.append(step)
    symbol = min((s for s in ("", "sa", "ua") if s in paths[-1]), key=lambda s: paths[-1][s][:2])
    cost, chosen = paths[-1][symbol][0], []
    for i in range(len(segments), 0, -1):
        *_, symbol, own = paths[i][symbol]
        chosen.append((own, segments[i - 1][own][1]))
    return cost, chosen[::-1]


@dataclass
class Repair:
    """``report``: one row per conversation. ``turns``: the repaired turns."""

    report: DataFrame
    turns: DataFrame


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in order, each with its place ``at`` in the whole table, its digest and its fault but for copies."""
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    order = ["conversation", "turn", "role"]
    # Rows of one conversation may lie in several partitions; their texts' beginnings deal out rows without numbers.
    placed = rows.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    last = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*+\z", 1)
    fault = F.when(F.coalesce(last, F.lit("")) == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    digest = F.sha2(F.to_json(F.struct("role", "text")), 256)
    return materialize(
        placed.select("*", F.monotonically_increasing_id().alias("at"), fault.alias("fault"), digest.alias("digest")),
        "ordered-turns",
    )


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repair:
    """Find and apply the cheapest repair of every conversation.

    Turns are taken by number, NULLs first, then by role and text. A turn's
    first fault counts: *blank* (nothing but white space, or NULL), *duplicate*
    (role and text as in an earlier turn), *truncated* (no full stop, question or
    exclamation mark at the end). Blank and duplicate turns are always deleted;
    a role other than system, user and assistant, or NULL, has to go too.

    ``report`` has ``gaps`` (numbers missing between the first and the last),
    the three faults' counts, ``illegal`` (neighbours whose roles may not follow
    each other), ``cost`` and ``audit``: one letter for each turn kept,
    re-roled, deleted or inserted, in order. ``turns`` has the conversation,
    ``position`` (from 0), ``role``, ``text`` and ``edit``; inserted turns are empty.
    A NULL conversation is one like any other; an empty table gives no rows.
    """
    kind = turns.schema[conversation].dataType.simpleString()
    rows = _ordered(turns, conversation, turn, role, text)
    slim = rows.select("conversation", "at", "turn", "fault", "digest", F.substring("role", 1, 1).alias("initial"))
    copies = slim.groupBy("conversation", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = copies.select(F.col("conversation").alias("c"), F.col("digest").alias("d"), "first")
    known = slim.join(copies, F.col("conversation").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left")
    repeated = F.col("first").isNotNull() & (F.col("first") < F.col("at")) & (F.col("fault") != "b")
    known = known.withColumn("fault", F.when(repeated, "d").otherwise(F.col("fault")))
    letter = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("-")
    in_order = F.array_sort(F.collect_list(F.struct("at", letter.alias("role"), "fault")))
    segments = (
        known.groupBy("conversation", F.floor(F.col("at") / SEGMENT).alias("segment"))
        .agg(in_order.alias("turns"), *[F.count_if(F.col("fault") == f).alias(f) for f in "bdt"])
        .select(
            "conversation",
            F.col("turns")[0]["at"].alias("at"),
            F.array_join("turns.role", "").alias("roles"),
            F.array_join("turns.fault", "").alias("faults"),
            *"bdt",
        )
    )

    def parse(batch: pa.RecordBatch) -> dict:
        columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
        roles, faults = columns["roles"].to_pylist(), columns["faults"].to_pylist()
        cells = [span_cells(r, f) for r, f in zip(roles, faults, strict=True)]
        return columns | {
            "illegal": [sum(r[i : i + 2] not in FOLLOWS for i in range(len(r) - 1)) for r in roles],
            "border": [r[0] + r[-1] for r in roles],
            "cells": [[{"symbol": s, "cost": c, "audit": a} for s, (c, a) in x.items()] for x in cells],
        }

    cells_type = "array<struct<symbol: string, cost: long, audit: string>>"
    parsed = map_texts(
        segments, f"conversation {kind}, at long, b long, d long, t long, illegal long, border string, cells {cells_type}", parse
    )
    joined = parsed.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("at", "border", "cells"))).alias("segments"), *[F.sum(c).alias(c) for c in ("b", "d", "t", "illegal")]
    )

    def combine(batch: pa.RecordBatch) -> dict:
        columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
        costs, audits, plans, illegal = [], [], [], []
        for found, n in zip(columns["segments"].to_pylist(), columns["illegal"].to_pylist(), strict=True):
            cost, chosen = best_repair([{c["symbol"]: (c["cost"], c["audit"]) for c in s["cells"]} for s in found])
            borders = [s["border"] for s in found]
            illegal.append(n + sum(a[1] + b[0] not in FOLLOWS for a, b in zip(borders, borders[1:])))
            costs.append(cost)
            audits.append("".join(audit for _, audit in chosen))
            plan, position = [], 0
            for s, (symbol, audit) in zip(found, chosen, strict=True):
                plan.append({"at": s["at"], "position": position, "first": symbol[:1], "audit": audit})
                position += len(audit) - audit.count("D")
            plans.append(plan)
        return columns | {"illegal": illegal, "cost": costs, "audit": audits, "plan": plans}

    plan_type = "array<struct<at: long, position: long, first: string, audit: string>>"
    repaired = materialize(
        map_texts(joined, f"conversation {kind}, b long, d long, t long, illegal long, cost long, audit string, plan {plan_type}", combine),
        "repairs",
    )
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = slim.groupBy("conversation").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps")).withColumnRenamed("conversation", "c")
    report = repaired.join(gaps, F.col("conversation").eqNullSafe(F.col("c"))).select(
        F.col("conversation").alias(conversation),
        "gaps",
        F.col("b").alias("blank"),
        F.col("d").alias("duplicate"),
        F.col("t").alias("truncated"),
        "illegal",
        "cost",
        "audit",
    )
    return Repair(report, _apply(repaired, rows, conversation))


def _apply(repaired: DataFrame, rows: DataFrame, conversation: str) -> DataFrame:
    kind = repaired.schema["conversation"].dataType.simpleString()

    def edits(batch: pa.RecordBatch) -> dict:
        """Every turn that the segments' audits leave: where its text lies, and its role if that is new."""
        out: dict = {"conversation": [], "place": [], "position": [], "edit": [], "new_role": []}
        columns = [c.to_pylist() for c in batch.columns]
        for key, at, position, first, audit in zip(*columns, strict=True):
            role = first
            for edit in audit:
                if edit != "D":
                    values = (key, None if edit == "I" else at, position, edit, None if edit == "K" else ROLES[role])
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
                    position, role = position + 1, "a" if role == "u" else "u"
                at += edit != "I"
        return out

    pieces = repaired.select("conversation", F.explode("plan").alias("p")).select("conversation", "p.at", "p.position", "p.first", "p.audit")
    kept = map_texts(pieces, f"conversation {kind}, place long, position long, edit string, new_role string", edits)
    texts = rows.select("at", "role", "text")
    return kept.join(texts, kept["place"] == texts["at"], "left").select(
        F.col("conversation").alias(conversation),
        "position",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )
