"""Standard licence headers, repetitive texts, outlying vectors and repeated keys."""

import random

import numpy as np
import pytest

from adlift.llm import contamination, licenses, neighbours, simhash

HEADER = """
    This {what} is free software; you can redistribute it and/or modify it under the terms of
    the GNU {name} as published by
    the Free Software Foundation; either version {version} of the License, or
    (at your option) any later version.

    This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See
    the GNU {name} for more details.

    You should have received a copy of
    the GNU {name} along with this {what}.
"""


def licences_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licenses"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_standard_headers_give_their_version(spark):
    cases = [("General Public License", "2", "GPL-2.0"), ("General Public License", "3", "GPL-3.0"), ("Lesser General Public License", "2.1", "LGPL-2.1")]
    texts = [HEADER.format(what="program", name=name, version=version) for name, version, _ in cases]
    commented = ["\n".join(" * " + line.strip() for line in t.splitlines()) for t in texts]
    assert licences_of(spark, texts + commented) == [[licence] for *_, licence in cases] * 2


def test_every_tag_and_the_short_forms(spark):
    tags = [f"// SPDX-License-Identifier: {name}\nint main;" for name in licenses.TAGGED]
    assert licences_of(spark, tags) == [[name] for name in licenses.TAGGED]
    short = {"License: MIT": "MIT", "Licensed under MIT.": "MIT", "Released under the GPLv3": "GPL-3.0", "licence is GPL v2 only": "GPL-2.0"}
    assert licences_of(spark, list(short)) == [[name] for name in short.values()]
    assert licences_of(spark, ["You may submit it.", "A limited licence: submit nothing"]) == [[], []]


def fewest_edits(passage, text):
    """Fewest edits between the passage and any stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_search_finds_what_the_full_table_finds():
    chance = random.Random(7)
    words = ["ha", "ho", "river", "stone", "cloud", "window"]
    found = missed = 0
    for _ in range(60):
        passage = " ".join(chance.choice(words) for _ in range(chance.randrange(8, 30)))
        index = contamination.PassageIndex([(1, passage)])
        near = list(passage)
        for _ in range(chance.randrange(16)):
            near[chance.randrange(len(near))] = chance.choice("xyz")
        around = [" ".join(chance.choice(words) for _ in range(20)) for _ in range(2)]
        text = contamination.normalise(" ".join([around[0], "".join(near), around[1]]))
        edits = fewest_edits(contamination.normalise(passage), text)
        hit = index.search(text.decode())
        assert [h[1] for h in hit] == ([edits] if edits <= index.budgets[0] else [])
        found, missed = found + bool(hit), missed + (not hit)
    assert found > 10 and missed > 3


def test_repetitive_text_needs_little_memory():
    import tracemalloc

    index = contamination.PassageIndex([(1, "ha " * 200), (2, "a passage that occurs once only, near the end of it")])
    tracemalloc.start()
    hits = index.search("ha " * 340_000 + "a passage that occurs once only near the end of it")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [h[:2] for h in hits] == [(1, 0), (2, 0)] and peak < 600 << 20


def test_a_very_large_vector_spoils_no_search(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(300, 8))
    vectors[7] *= 1e200
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    points, graph = neighbours.build_graph(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {}
    for r in neighbours.search_graph(points, graph, points.where("key % 20 = 0"), 5).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    right = 0
    for q in range(0, 300, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        right += len(set(np.argsort(-score)[:5].tolist()) & set(found[q].values()))
    assert right >= 0.9 * 5 * 15


@pytest.mark.parametrize("key", [5, None])
def test_two_texts_under_one_key_both_stay(spark, key):
    one, two = "river stone cloud window " * 9, "engine harbour lantern paper morning " * 8
    docs = spark.createDataFrame([(1, one), (key, one), (key, two), (key, two), (9, two)], "doc_id long, text string")
    kept = sorted(r["text"] for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == [two, one]
