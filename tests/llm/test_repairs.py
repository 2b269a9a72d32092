"""Fill-in-the-middle, conversation repair and personal data on small made-up rows, against brute force."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from adlift.llm import conversations, fill_in_middle, personal_data

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(key, text):
    """The same arrangement by plain list operations."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return key, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_matches_list_operations_and_reads_back(spark):
    texts = [None, "", " \n ", "one", "tail of space \t\n", "é😀 x y  z", "has <P> in it", "< P> <<S", "w " * 200_000, "x" * 300_000]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(None, "no key"), (3, "same"), (3, "same")]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], "doc_id long, text string, output string, n int")
    out = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored_text()).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in out))) == sorted(str(rearranged(*r)) for r in rows)
    assert sorted(r["back"] for r in out) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def shortest_repair(turns):
    """The cheapest repair by shortest paths over (turns read, last role): cost, audit and repaired turns."""
    names, after = {"u": "user", "a": "assistant"}, {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i > len(turns):
            return cost, audit, out
        if i == len(turns) and last in ("", "a"):
            heapq.heappush(heap, (cost, audit, i + 1, last, out))
        for role in after[last]:
            if role in names:
                heapq.heappush(heap, (cost + 2, audit + "I", i, role, (*out, (names[role], ""))))
        if i < len(turns):
            name, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            for role in after[last] if fault not in "bd" else "":
                extra = fault == "t"
                if (name or "")[:1] == role:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role, (*out, (name, text))))
                if role in names:
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, role, (*out, (names[role], text))))


def faults_of(turns):
    seen = set()
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        yield role, text, "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"
        seen.add((role, text))


@pytest.mark.parametrize("segment", [1024, 4])
def test_repairs_are_the_cheapest(spark, monkeypatch, segment):
    # Made-up turns with every fault; small segments make conversations span several of them.
    monkeypatch.setattr(conversations, "SEGMENT", segment)
    chance, rows = random.Random(segment), []
    for c in [None, *range(60)]:
        for _ in range(chance.randrange(14)):
            role = chance.choice(["user", "user", "assistant", "assistant", "system", "tool", "", None])
            rows.append((c, chance.choice([None, *range(12)]), role, chance.choice(["Yes.", "No", "Why? \n", " \t", "", None, "Well!", "A", "B."]), 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    repair = conversations.repair_conversations(turns)
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.report.collect()}
    after = {}
    for r in repair.turns.orderBy("position").collect():
        after.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    by_conversation = {}
    for c, turn, role, text, _ in rows:
        order = (turn is not None, turn or 0, role is not None, role or "", text is not None, text or "")
        by_conversation.setdefault(c, []).append((order, turn, role, text))
    assert report.keys() == by_conversation.keys()
    for c, found in by_conversation.items():
        found.sort(key=lambda r: r[0])
        marked = list(faults_of([(role, text) for *_, role, text in found]))
        numbers = {turn for _, turn, *_ in found if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        counts = [sum(f == kind for *_, f in marked) for kind in "bdt"]
        illegal = sum((a[0] or "-")[:1] + (b[0] or "-")[:1] not in ("su", "ua", "au") for a, b in pairwise(marked))
        cost, audit, out = shortest_repair(marked)
        assert report[c] == (gaps, *counts, illegal, cost, audit)
        assert after.get(c, []) == list(out)


def test_no_conversations(spark):
    repair = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report.count() == 0 and repair.turns.count() == 0


PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_pattern_spans_match_plain_patterns_and_stay_linear():
    chance = random.Random(3)
    for alphabet in ("1234a.@ +-()25", "19.", "a@.b", "0123 -"):
        for _ in range(4000):
            text = "".join(chance.choice(alphabet) for _ in range(chance.randrange(45)))
            assert personal_data.pattern_spans(text) == plain_spans(text)
    for unit in ("1", "a", "a@", "1.", "+1", "1 ", "@a."):
        personal_data.pattern_spans(unit * 400_000)


def test_tagger_slopes_match_differences():
    tagger, chance = personal_data.Tagger(hidden=3), np.random.default_rng(0)
    codes, labels = chance.integers(30, 60, (9, 4)), chance.integers(0, 5, (9, 4))
    _, slopes = tagger.gradients(codes, labels)
    for values, slope in zip(tagger.parameters(), slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle, losses = values[at], []
        for step in (0.01, -0.01):
            values[at] = middle + step
            losses.append(tagger.gradients(codes, labels)[0])
        values[at] = middle
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def made_up(kind, chance):
    """Personal data made up for these tests."""
    if kind == "email":
        return f"{chance.choice(['ann', 'bo', 'cy'])}.{chance.randrange(90)}@host{chance.randrange(9)}.example.org"
    if kind == "ip":
        return ".".join(str(chance.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({chance.randrange(200, 999)}) 555-{chance.randrange(1000, 9999)}"
    body = "4" + "".join(str(chance.randrange(10)) for _ in range(14))
    return next(body + d for d in "0123456789" if personal_data.passes_luhn(body + d))


def test_tagger_adds_what_runs_together_and_nothing_else(spark):
    chance = random.Random(5)
    words = "river stone cloud window silver morning paper engine harbour lantern".split()

    def prose(n):
        return " ".join(chance.choice(words) for _ in range(n))

    kinds = list(PATTERNS)
    rows = [(i, f"{prose(12)} {made_up(kinds[i % 4], chance)} {prose(12)} key={chance.randbytes(12).hex()} {prose(5)}") for i in range(1200)]
    held, truth = [], {}
    for i in range(2000, 2200):
        first, second = prose(100), made_up("phone", chance)
        held.append((i, f"{first} {second} {made_up('card', chance)} {prose(80)}"))
        truth[i] = {("phone", len(first) + 1, len(first) + 1 + len(second)), ("card", len(first) + len(second) + 2, len(first) + len(second) + 18)}
    clean = [(i, f"{prose(40)} {chance.randbytes(15).hex()} version {i}.{i % 7} {prose(9)}") for i in range(3000, 3200)]
    odd = [(None, "no key"), (1, None), (2, ""), (3, "long " * 100_000), (4, "é" * 420 + " a@b.cd"), (4, "é" * 420 + " a@b.cd")]
    schema = "doc_id long, text string, spans int"
    tagger = personal_data.train_tagger(spark.createDataFrame([(*r, 0) for r in rows], schema))
    found = personal_data.find_personal_data(spark.createDataFrame([(*r, 0) for r in held + clean + odd], schema), tagger).collect()
    assert len(found) == len(held + clean + odd)
    texts = dict(held + clean)
    for r in found:
        assert set(r["base"]) <= set(r["spans"])
        if r["doc_id"] in texts:
            assert [(s["start"], s["kind"], s["end"]) for s in r["base"]] == plain_spans(texts[r["doc_id"]])
    spans = {r["doc_id"]: {tuple(s) for s in r["spans"]} for r in found}
    assert sum(len(t & spans[i]) for i, t in truth.items()) >= 0.9 * 2 * len(truth)
    assert sum(len(spans[i]) for i, _ in clean) == sum(len(plain_spans(t)) for _, t in clean)
    assert [tuple(s) for s in next(r for r in found if r["doc_id"] == 4)["spans"]] == [("email", 421, 427)]


def test_without_labelled_spans_the_patterns_alone_decide(spark):
    docs = spark.createDataFrame([(1, "nothing here"), (2, None)], "doc_id long, text string")
    assert personal_data.train_tagger(docs) is None and personal_data.train_tagger(docs.limit(0)) is None
    assert [r["spans"] for r in personal_data.find_personal_data(docs, None).collect()] == [[], []]
