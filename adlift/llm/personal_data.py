"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns find what stands alone. A character-level bidirectional LSTM with a
conditional random field on top adds what they miss, above all numbers that run
into one another, such as a card number after a phone number, and numbers written
in other ways. It is trained in numpy on spans that the patterns labelled, set
side by side and written anew.

A text is read in overlapping windows. Each character takes its label from the
window in whose inner part it lies, and spans are formed over the whole text, so
neither their place nor the batch they came in matters.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
# At most this many texts, in the order of their keys' hashes, train the model.
TRAINING_TEXTS = 20_000
# Characters of a window, and how many at either end serve as context only.
WINDOW, MARGIN = 416, 16
# Windows read at once.
BATCH = 2048
HIDDEN = 6
# ASCII characters have codes of their own; all others share one, and one stands for the outside of a text.
OTHER, OUTSIDE = 128, 129

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            head = text[done:at]
            start = done + len(head.rstrip(_LOCAL))
            if start < at:
                yield start, domain.end()
                at = domain.end() - 1
        done = at + 1
        at = text.find("@", done)


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = [p.lstrip("0") for p in text.split(".")]
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        return len(text) < 40 and 12 <= len(_digits(text)) <= 19 and passes_luhn(_digits(text))
    return kind == "email" or 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str | None) -> list[tuple[int, str, int]]:
    """Start, kind and end of what the patterns find, in order of start and kind; linear in the text's length."""
    if not text:
        return []
    found = [(a, "email", b) for a, b in _emails(text)]
    for chain in _DOTTED.finditer(text):
        if chain.group().count(".") >= 3:
            runs = [m.span() for m in re.finditer("[0-9]+", chain.group())]
            found += [(chain.start() + runs[i][0], "ip", chain.start() + runs[i + 3][1]) for i in range(0, len(runs) - 3, 4)]
    found += [(m.start(), "card", m.end()) for m in _NUMBER.finditer(text)]
    if "+" in text:
        found += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text)]
    valid = [(a, kind, b) for a, kind, b in found if _valid(kind, text[a:b])]
    return sorted(valid, key=lambda s: (s[0], KINDS.index(s[1])))


def character_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(points, OTHER).astype(np.uint8)


def _squash(x: np.ndarray, room: np.ndarray) -> None:
    """x / (1 + |x|) in place."""
    np.abs(x, out=room)
    room += 1
    np.divide(x, room, out=x)


class Tagger:
    """Bidirectional LSTM with a CRF: label 0 is none, label k is kind k - 1.

    Gates and cells use x / (1 + |x|), which is cheaper than tanh. Arrays hold
    features first, one column a window. ``inputs`` are what each character adds
    to the gates (forget, input, output, new value), once for each direction.
    """

    def __init__(self, seed: int = 0, hidden: int = HIDDEN):
        chance, labels = np.random.default_rng(seed), len(KINDS) + 1
        self.inputs = chance.normal(0, 0.3, (2, 4 * hidden, OUTSIDE + 1)).astype("f4")
        self.inputs[:, :hidden] += 2
        self.recurrent = chance.normal(0, 0.3, (2, 4 * hidden, hidden)).astype("f4")
        self.outputs = chance.normal(0, 0.3, (2, labels, hidden)).astype("f4")
        self.bias = np.zeros((labels, 1), "f4")
        self.moves = np.zeros((labels, labels), "f4")

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias, self.moves]

    def _run(self, codes: np.ndarray, way: int, scores: np.ndarray, keep: list | None = None) -> None:
        """Read the windows' codes (time, window) in one direction and add to the labels' scores."""
        hidden, n = self.recurrent.shape[2], codes.shape[1]
        h, c, held = (np.zeros((hidden, n), "f4") for _ in range(3))
        gates, added, room = (np.empty((4 * hidden, n), "f4") for _ in range(3))
        for t in range(len(codes))[:: -1 if way else 1]:
            before = (h.copy(), c.copy()) if keep is not None else None
            np.take(self.inputs[way], codes[t], axis=1, out=added, mode="clip")
            np.matmul(self.recurrent[way], h, out=gates)
            gates += added
            _squash(gates, room)
            raw = gates.copy() if keep is not None else None
            opened = gates[: 3 * hidden]
            opened *= 0.5
            opened += 0.5
            c *= gates[:hidden]
            np.multiply(gates[hidden : 2 * hidden], gates[3 * hidden :], out=held)
            c += held
            np.copyto(h, c)
            _squash(h, held)
            if keep is not None:
                keep.append((t, *before, raw, gates.copy(), h.copy()))
            h *= gates[2 * hidden : 3 * hidden]
            scores[t] += self.outputs[way] @ h

    def scores(self, codes: np.ndarray, keep: tuple | None = None) -> np.ndarray:
        scores = np.empty((len(codes), len(self.bias), codes.shape[1]), "f4")
        scores[:] = self.bias
        for way in (0, 1):
            self._run(codes, way, scores, keep[way] if keep else None)
        return scores

    def best_labels(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest labels of windows of codes (time, window), as (time, window)."""
        scores = self.scores(codes)
        labels = np.zeros(codes.shape, np.uint8)
        # Where no label but 0 can gain over it, whatever the moves add, all labels are 0.
        gain = max(0.0, float((self.moves - self.moves[0, 0]).max()))
        lead = scores[:, 1:].max(axis=1) - scores[:, 0]
        open_ = np.flatnonzero((lead > -2 * gain - 1e-3).any(axis=0))
        if len(open_):
            labels[:, open_] = self._decode(scores[:, :, open_])
        return labels

    def _decode(self, scores: np.ndarray) -> np.ndarray:
        best, back = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            paths = best[:, None] + self.moves[:, :, None]
            back[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + scores[t]
        labels = np.empty((len(scores), scores.shape[2]), np.uint8)
        labels[-1] = best.argmax(axis=0)
        for t in range(len(scores) - 1, 0, -1):
            labels[t - 1] = np.take_along_axis(back[t], labels[t][None].astype(np.intp), 0)[0]
        return labels

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of the labels a window, and its slope for every parameter."""
        keep: tuple = ([], [])
        scores = self.scores(codes, keep)
        steps, kinds, n = scores.shape
        moves = self.moves[:, :, None]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, steps):
            forward[t] = _log_sum(forward[t - 1][:, None] + moves, 0) + scores[t]
        for t in range(steps - 2, -1, -1):
            backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[None], 1)
        total = _log_sum(forward[-1], 0)
        d_scores = np.exp(forward + backward - total)
        chosen = labels[:, None] == np.arange(kinds)[:, None]
        gold = (scores * chosen).sum(axis=(0, 1)) + self.moves[labels[:-1], labels[1:]].sum(axis=0)
        pairs = np.exp(forward[:-1, :, None] + moves + (scores + backward)[1:, None] - total)
        d_moves = pairs.sum(axis=(0, 3)) - np.einsum("tib,tjb->ij", chosen[:-1].astype("f4"), chosen[1:].astype("f4"))
        d_scores = (d_scores - chosen) / n
        out = [np.zeros_like(p) for p in self.parameters()]
        out[3], out[4] = d_scores.sum(axis=(0, 2))[:, None], d_moves / n
        for way in (0, 1):
            self._back(codes, way, keep[way], d_scores, out)
        return float((total - gold).mean()), out

    def _back(self, codes: np.ndarray, way: int, keep: list, d_scores: np.ndarray, out: list) -> None:
        hidden = self.recurrent.shape[2]
        d_h, d_c = 0.0, 0.0
        slopes = np.empty((len(codes), 4 * hidden, codes.shape[1]), "f4")
        for t, h_before, c_before, raw, gates, squashed in reversed(keep):
            forget, enter, leave, new = (gates[i * hidden : (i + 1) * hidden] for i in range(4))
            out[2][way] += d_scores[t] @ (squashed * leave).T
            d_h = d_h + self.outputs[way].T @ d_scores[t]
            d_c = d_c + d_h * leave * (1 - np.abs(squashed)) ** 2
            slope = np.concatenate([d_c * c_before * 0.5, d_c * new * 0.5, d_h * squashed * 0.5, d_c * enter])
            slope *= (1 - np.abs(raw)) ** 2
            slopes[t] = slope
            out[1][way] += slope @ h_before.T
            d_h, d_c = self.recurrent[way].T @ slope, d_c * forget
        flat = codes.ravel()
        for k in range(4 * hidden):
            out[0][way, k] = np.bincount(flat, slopes[:, k].ravel(), OUTSIDE + 1)

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.03) -> float:
        """Learn from windows (window, time) by Adam; returns the last steps' mean loss."""
        chance, losses = np.random.default_rng(1), []
        mean, square = ([np.zeros_like(p) for p in self.parameters()] for _ in range(2))
        for step in range(1, steps + 1):
            rows = chance.integers(0, len(codes), batch)
            loss, slopes = self.gradients(codes[rows].T.astype(np.intp), labels[rows].T)
            losses.append(loss)
            size = np.sqrt(sum(float((g**2).sum()) for g in slopes))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, s in zip(self.parameters(), slopes, mean, square, strict=True):
                g = g / max(1.0, size / 5)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        return float(np.mean(losses[-50:]))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _rewritten(kind: str, text: str, chance: random.Random) -> str:
    """A labelled span with other digits, at times written in another common way."""
    if kind in ("card", "phone"):
        text = _DIGITS.sub(lambda _: str(chance.randrange(10)), text)
        way = chance.random()
        digits = _digits(text)
        if kind == "card" and way < 0.3:
            text = chance.choice(" -").join(digits[i : i + 4] for i in range(0, len(digits), 4))
        elif kind == "phone" and way < 0.4 and len(digits) >= 10:
            area, middle, end = digits[-10:-7], digits[-7:-4], digits[-4:]
            text = chance.choice([f"({area}) {middle}-{end}", f"{area}-{middle}-{end}", f"{area}.{middle}.{end}", f"+{digits}"])
    elif kind == "ip":
        text = ".".join(str(chance.randrange(256)) for _ in range(4))
    return text


def training_windows(spans: list, contexts: list[str], n: int = 12_000, width: int = 96, seed: int = 0):
    """Codes and labels of windows in which labelled spans stand in other texts, alone or side by side."""
    chance = random.Random(seed)
    by_kind = [[s for k, s in spans if k == kind] for kind in KINDS]
    known = [(kind, found) for kind, found in zip(KINDS, by_kind, strict=True) if found]
    codes, labels = np.full((n, width), OUTSIDE, np.uint8), np.zeros((n, width), np.uint8)
    for row in range(n):
        text = chance.choice(contexts)
        cut = chance.randrange(len(text) + 1)
        cut = text.rfind(" ", 0, cut) + 1
        parts = [(text[:cut], 0)]
        for _ in range(chance.choice([0, 1, 1, 1, 2, 2, 3]) if known else 0):
            kind, found = chance.choice(known)
            parts += [(_rewritten(kind, chance.choice(found), chance), KINDS.index(kind) + 1), (chance.choice([" ", " ", " ", ", ", "\n", ". "]), 0)]
        parts.append((text[cut:], 0))
        whole = character_codes("".join(p for p, _ in parts))
        marks = np.repeat(np.array([k for _, k in parts], np.uint8), [len(p) for p, _ in parts])
        # Keep the spans inside, at any place in the window; texts may begin or end there.
        first = chance.randrange(max(1, cut - width // 2), cut + 2) - 1 if cut > 8 else 0
        size = min(width, len(whole) - first)
        at = 0 if first or size == width else chance.randrange(width - size + 1)
        codes[row, at : at + size], labels[row, at : at + size] = whole[first : first + size], marks[first : first + size]
    return codes, labels


def train_tagger(docs: DataFrame, key: str = "doc_id", text: str = "text", limit: int = TRAINING_TEXTS) -> Tagger | None:
    """A tagger from the pattern spans of at most ``limit`` texts; None if the patterns find nothing there.

    From each text come its spans and one stretch without any, up to 96 characters.
    """
    keys = docs.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct().orderBy(F.xxhash64("key"), "key").limit(limit)

    def extract(batch: pa.RecordBatch) -> dict:
        out: dict = {"key": batch.column(0), "kinds": [], "spans": [], "context": []}
        for content in batch.column(1).to_pylist():
            found = pattern_spans(content)
            out["kinds"].append([k for _, k, _ in found])
            out["spans"].append([content[a:b] for a, _, b in found])
            edge = max((b for *_, b in found), default=0)
            rest = (content or "")[edge:]
            # Stretches with digits teach most; what a span leaves behind may belong to it.
            digit = _DIGITS.search(rest, 8)
            begin = max(8 if edge else 0, digit.start() - 48 if digit else 0)
            clean = not digit or not re.search(r"[0-9][0-9. -]{7}|\+", rest[begin : begin + 96])
            out["context"].append(rest[begin : begin + 96] if clean or re.search(r"[a-z]=|[A-Z0-9]{20}|= \"", rest[begin : begin + 96]) else None)
        return out

    # The broadcast side has at most ``limit`` keys.
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(keys), "key")
    kind = docs.schema[key].dataType.simpleString()
    rows = map_texts(chosen, f"key {kind}, kinds array<string>, spans array<string>, context string", extract).collect()
    rows.sort(key=lambda r: (str(r["key"]), r["context"] or ""))
    spans = [s for r in rows for s in zip(r["kinds"], r["spans"], strict=True) if len(s[1]) < 64]
    contexts = [r["context"] for r in rows if r["context"]]
    if not spans or not contexts:
        return None
    tagger = Tagger()
    tagger.fit(*training_windows(spans, contexts))
    return tagger


def tagged_spans(texts: list[str | None], tagger: Tagger) -> list[list[tuple[int, str, int]]]:
    """The spans that the tagger sees in each text."""
    inner = WINDOW - 2 * MARGIN
    codes = [character_codes(t or "") for t in texts]
    windows = np.array([-(-len(c) // inner) for c in codes], np.int64)
    ends = np.cumsum(windows)
    labels = [np.zeros(len(c), np.uint8) for c in codes]
    owner = np.repeat(np.arange(len(codes)), windows)
    for begin in range(0, int(ends[-1]) if len(ends) else 0, BATCH):
        rows = range(begin, min(begin + BATCH, int(ends[-1])))
        block = np.full((len(rows), WINDOW), OUTSIDE, np.uint8)
        starts = [(i - int(ends[owner[i]] - windows[owner[i]])) * inner for i in rows]
        for line, i, start in zip(block, rows, starts, strict=True):
            low = max(0, start - MARGIN)
            part = codes[owner[i]][low : start + inner + MARGIN]
            line[low - start + MARGIN : low - start + MARGIN + len(part)] = part
        found = tagger.best_labels(np.ascontiguousarray(block.T).astype(np.intp))[MARGIN:-MARGIN]
        for column in np.flatnonzero(found.any(axis=0)).tolist():
            whole, start = labels[owner[rows[column]]], starts[column]
            whole[start : start + inner] = found[: len(whole) - start, column]
    spans = []
    for marks in labels:
        edges = np.flatnonzero(np.diff(marks, prepend=0, append=0)) if marks.any() else np.empty(0, np.int64)
        spans.append([(a, KINDS[marks[a] - 1], b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if marks[a]])
    return spans


_WHOLE = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+){3}"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"[+(]?[0-9][ ().0-9-]+[0-9]"),
}


def personal_spans(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list, list]]:
    """Each text's pattern spans, and all its spans.

    A span of the tagger counts if it reads as its kind, stands between other
    characters than letters and digits, and crosses no pattern span.
    """
    added = tagged_spans(texts, tagger) if tagger else [[]] * len(texts)
    result = []
    for text, more in zip(texts, added, strict=True):
        base = pattern_spans(text)
        free = [
            (a, kind, b)
            for a, kind, b in more
            if _WHOLE[kind].fullmatch(text, a, b)
            and _valid(kind, text[a:b])
            and not (a and text[a - 1].isalnum())
            and not text[b : b + 1].isalnum()
            and all(b <= c or d <= a for c, _, d in base)
        ]
        result.append((base, sorted(base + free, key=lambda s: (s[0], KINDS.index(s[1])))))
    return result


def find_personal_data(docs: DataFrame, tagger: Tagger | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the key, ``base`` (spans of the patterns) and ``spans`` (with those of the tagger).

    A span is ``kind``, ``start`` and ``end`` in code points, end exclusive; they
    are ordered by start. NULL and empty texts have none; repeated rows and NULL
    keys are rows like others.
    """

    def run(batch: pa.RecordBatch) -> dict:
        found = personal_spans(batch.column(1).to_pylist(), tagger)
        base, every = ([[{"kind": k, "start": a, "end": b} for a, k, b in spans] for spans in part] for part in zip(*found, strict=True))
        return {"key": batch.column(0), "base": base, "spans": every}

    kind, spans = docs.schema[key].dataType.simpleString(), "array<struct<kind: string, start: long, end: long>>"
    out = map_texts(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), f"key {kind}, base {spans}, spans {spans}", run)
    return out.withColumnRenamed("key", key)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold personal data; the counts are those of the pattern spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))

    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
