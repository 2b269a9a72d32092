"""Packing and token files as exact round trips; neighbour search against brute force."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlift.llm import neighbours, packing, token_files, tokens

TEXTS = [
    (3, "Two  spaces, a\ttab\n\n and it's done. é x"), (1, "word " * 3000), (2, None), (5, ""), (4, "a\x1cb \x1d c"),
    (None, "no key"), (7, "twice"), (7, "twice"), *((i, f"number {i} " * (i % 90)) for i in range(10, 300)),
]


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_path()


@pytest.fixture(scope="module")
def plain(path):
    library = Tokenizer.from_file(path)
    return lambda text, end: np.array(library.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_remembered_pieces_give_the_library_ids(path, plain):
    encode = tokens.Encoder(path)
    for _ in range(2):
        assert all(encode(t) == plain(t, 0)[:-4] for _, t in TEXTS)


def test_packing_places_every_id_once(spark, path, plain):
    docs = spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, length int")
    pieces = packing.pack(docs, path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for key, text in TEXTS:
        if key != 7:
            own = sorted(by_doc[key], key=lambda p: p["start"])
            assert b"".join(p["ids"] for p in own) == plain(text, 0) and own[0]["doc_tokens"] == len(plain(text, 0)) // 4
    assert len(by_doc[7]) == 2 and by_doc[7][0]["ids"] == by_doc[7][1]["ids"]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack(docs.limit(0), path).count() == 0


def test_cuts_add_up_and_leave_little_padding():
    for n in range(1, 3000):
        cut = packing.cut_lengths(n)
        assert sum(cut) == n and all(1024 // (1024 // c) - c <= packing.TOLERANCE for c in cut)


def test_blocks_round_trip_with_outliers():
    chance = np.random.default_rng(1)
    for n in (1, 255, 256, 257, 5000):
        for high in (1, 2, 50257, 2**32 - 1):
            ids = chance.integers(0, high, n, dtype=np.uint64).astype("<u4")
            ids[chance.random(n) < 0.03] = 2**32 - 1
            blocks = token_files.encode_blocks(ids)
            starts = np.cumsum([0, *map(len, blocks)])[:-1]
            assert (token_files.decode_blocks(b"".join(blocks), starts)[:n] == ids).all()


def test_token_files_round_trip_in_key_order(spark, scratch, path, plain):
    docs = spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, part int")
    files = token_files.write_token_files(docs, scratch, path)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    expected = sorted(TEXTS, key=lambda t: -1 if t[0] is None else t[0])
    start = 0
    for row, (key, text) in zip(rows, expected, strict=True):
        assert (row["key"], row["start"]) == (key, start) and zlib.crc32(row["ids"]) == zlib.crc32(plain(text, 2))
        start += row["n_tokens"]
    assert len(os.listdir(scratch)) >= files.count() > 0
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), f"{scratch}/none", path)).count() == 0


def test_neighbours_reach_the_recall_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(1500, 16)) * chance.uniform(0.5, 2, size=(1500, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(2001, None, 0), (2002, [0.0] * 16, 0), (2003, [math.nan] * 16, 0), (2004, [None] * 16, 0), (2005, [], 0), (2006, [1.0], 0)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, score int")
    points, graph = neighbours.build_graph(table)
    found = neighbours.search_graph(points, graph, points.where("key % 20 = 0"), 10).collect()
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append(r)
        assert r["score"] == pytest.approx(float(vectors[r["query_id"]] @ vectors[r["vec_id"]]))
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, near in got.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        assert [r["rank"] for r in sorted(near, key=lambda r: (-r["score"], r["vec_id"]))] == list(range(1, 11))
        hits += len({r["vec_id"] for r in near} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(got)
    few = spark.createDataFrame(rows[:5], "vec_id long, embedding array<double>, score int")
    points, graph = neighbours.build_graph(few)
    assert neighbours.search_graph(points, graph, points.where("key = 0"), 20).count() == 4
    none = neighbours.build_graph(table.limit(0))
    assert neighbours.search_graph(*none, none[0]).count() == 0
