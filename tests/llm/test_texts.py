"""The text operators on small made-up rows, compared with brute force where that is possible."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from adlift.llm import contamination, html_text, language, licenses, simhash, suffix_tree, toxicity
from tests.conftest import assert_same_rows

SCHEMA = "doc_id long, text string, score string, rank int"
WORDS = "river stone cloud garden window silver morning paper yellow engine harbour lantern".split()


def docs_of(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def sentence(seed, n=40):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) + str(chance.randrange(30)) for _ in range(n))


ODD = [(None, "no key"), (90, None), (91, ""), (92, " \n "), (93, "12 34 !?"), (94, "long " * 50_000), (95, "same"), (95, "same")]


def test_every_row_operator_handles_odd_and_no_rows(spark):
    empty, odd = docs_of(spark, []), docs_of(spark, ODD)
    profiles = language.load_profiles(language.learn_profiles(odd.withColumnRenamed("score", "lang")))
    labels = spark.createDataFrame([(95, 1), (None, 1), (90, None)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "tiny")], "item_id long, text string")
    model = toxicity.train_toxicity(odd, labels)
    tree, counts = suffix_tree.train_suffix_tree(odd.select("text"))
    for op in (
        licenses.scan_licenses,
        lambda d: language.identify_language(d, profiles),
        simhash.near_duplicates,
        lambda d: toxicity.score_toxicity(d, model),
        lambda d: suffix_tree.score_texts(d, tree, counts),
    ):
        assert op(odd).count() == len(ODD) and op(empty).count() == 0
    assert contamination.find_passages(odd, benchmark).count() == 0
    assert contamination.drop_contaminated(odd, benchmark).count() == len(ODD)
    untaught, none = suffix_tree.train_suffix_tree(empty.select("text"))
    assert suffix_tree.score_texts(odd, untaught, none).where("n_known > 0").count() == 0
    assert language.identify_language(odd, language.Profiles([])).where("lang_pred <> 'und'").count() == 0


def test_licenses(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
        "files. The above copyright notice and this permission notice\nshall be included in all copies."
    )
    apache = (
        "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in "
        "compliance with the License."
    )
    rows = [(1, mit), (2, apache), (3, "A line without an end\nReleased under the MIT License.\nLicensed under CC BY 4.0."),
            (4, "Nothing here."), (5, "Ask for a license to fish.")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert [found[i]["licenses"] for i in range(1, 6)] == [["MIT"], ["Apache-2.0"], ["MIT", "CC-BY-4.0"], [], []]
    assert found[2]["sentence_ids"] == ["apache2", "apache2-use"] and found[5]["n_unknown"] == 1


SPDX = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "BSD-3-Clause": "BSD-3-Clause", "BSD-2-Clause": "BSD-2-Clause",
        "GPL-3.0-only": "GPL-3.0", "GPL-2.0-or-later": "GPL-2.0", "MPL-2.0": "MPL-2.0"}


def test_license_tags_in_their_usual_spelling(spark):
    rows = [(i, f"// SPDX-License-Identifier: {tag}\nint x;") for i, tag in enumerate(SPDX)]
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert [found[i] for i in range(len(SPDX))] == [[name] for name in SPDX.values()]


def test_several_licenses_in_a_sentence(spark):
    rows = [
        (10, "Licensed under either the Apache License, Version 2.0 or the MIT license."),
        (11, "SPDX-License-Identifier: (MIT OR Apache-2.0)"),
        (12, "Use the GNU General Public License or the Apache License, Version 2.0"),
        (13, "Use the GNU General Public License as published, either version 3 of the License or later"),
        (14, "Copyright A, all rights reserved, under the MIT License"),
    ]
    found = {r["doc_id"]: set(r["licenses"]) for r in licenses.scan_licenses(docs_of(spark, rows)).collect()}
    assert found[10] == found[11] == {"Apache-2.0", "MIT"} and found[12] == {"GPL", "Apache-2.0"}
    assert found[13] == {"GPL-3.0"} and found[14] == {"MIT"}


def test_language_matches_plain_counts_and_tells_scripts_apart(spark, monkeypatch):
    text = "Straße, garden 12 été"
    plain = Counter(
        g for w in re.findall(r"[^\W\d_]+", text.lower()) for n in (1, 2, 3) for g in (w[i : i + n] for i in range(len(w) - n + 1))
    )
    key = lambda g: sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g))
    for chunk in (3, 1 << 20):
        monkeypatch.setattr(language, "CHUNK", chunk)
        keys, counts = language.count_grams(text)
        assert dict(zip(keys.tolist(), counts.tolist())) == {key(g): n for g, n in plain.items()}
    rows = [("en", "the garden and the river " * 5), ("de", "der Garten und der Fluss " * 5), (None, "zzz")]
    profiles = language.load_profiles(language.learn_profiles(spark.createDataFrame(rows, "lang string, text string")))
    assert profiles.classify("und der Wald")[0] == "de" and profiles.classify("and then the sea")[0] == "en"
    assert profiles.classify("Ελλάδα")[1] == 0
    kept = language.keep_known_languages(docs_of(spark, [(1, "the river"), (2, "Ελλάδα"), (3, None)]), profiles, 0.15)
    assert [r["doc_id"] for r in kept.collect()] == [1] and kept.columns == ["doc_id", "text", "score", "rank"]


def test_untaught_languages_in_latin_script_are_dropped_and_short_texts_stay(spark):
    english = (
        "The garden behind the old house was quiet in the morning, and the people who lived there went out to read the paper "
        "before they had to leave for work. When it rained they stayed in the kitchen and talked about the weather, the "
        "children and what they would do in the summer."
    )
    german = (
        "Der Garten hinter dem alten Haus war am Morgen still, und die Leute, die dort wohnten, gingen hinaus, um die Zeitung "
        "zu lesen, bevor sie zur Arbeit mussten. Wenn es regnete, blieben sie in der Küche und sprachen über das Wetter."
    )
    polish = (
        "Rząd ogłosił wczoraj, że nowe przepisy dotyczące szkół wejdą w życie od przyszłego roku i wszystkie gminy muszą się "
        "przygotować."
    )
    italian = (
        "Il governo ha annunciato ieri che le nuove misure per la scuola entreranno in vigore dal prossimo anno e che tutti i "
        "comuni dovranno prepararsi."
    )
    rows = [(1, "en", english), (2, "de", german), (3, None, polish), (4, None, italian), (5, None, "They talked about the weather.")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, lang string, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 5]


def plain_fingerprint(text):
    tokens = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def test_near_duplicates_equal_all_pairs(spark):
    rows = []
    for g in range(12):
        base = sentence(g, 120).split()
        for copy in range(1 + g % 5):
            changed = list(base)
            if copy:
                changed[copy * 7] = "Änderung"
            rows.append((len(rows), " ".join(changed)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "one two")]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(got[i]["fingerprint"] == f"{prints[i]:016x}" for i in prints)
    root = {i: i for i in prints}
    for _ in rows:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {i: got[i]["component_id"] for i in prints} == root and len(set(root.values())) < len(root)
    kept = simhash.drop_near_duplicates(docs_of(spark, [*rows, rows[0]]))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_bk_tree_finds_all_within_radius():
    chance = random.Random(5)
    values = list({chance.getrandbits(12) for _ in range(300)})
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    assert all(sorted(tree.within(v, 2)) == sorted(w for w in values if (v ^ w).bit_count() <= 2) for v in values[:40])


def test_suffix_tree_base_is_word_frequency_and_repeats_score_higher(spark):
    rows = [(i, sentence(i % 7)) for i in range(60)] + [(60, "never seen words"), (61, None)]
    taught = docs_of(spark, rows[:50])
    tree, counts = suffix_tree.train_suffix_tree(taught.select("text"))
    got = {r["doc_id"]: r for r in suffix_tree.score_texts(docs_of(spark, rows), tree, counts).collect()}
    tokens = lambda t: [*(t or "").lower().split(), ""]
    c = Counter(w for _, t in rows[:50] for w in tokens(t))
    total = sum(c.values()) + 0.1 * (len(c) + 1)
    for i, t in rows:
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((c[w] + 0.1) / total) for w in tokens(t)))
        assert got[i]["n_known"] == sum(w in c for w in tokens(t)) and got[i]["n_tokens"] == len(tokens(t))
    assert all(got[i]["score"] > 0.5 * got[i]["base_score"] for i in range(50, 60))


def test_word_keys_tell_words_apart_and_nothing_else():
    texts = [None, "", " \t", "Ab\x0bcd", "ab", "cd ab", "é É ba", "x" * 70_000, "ab\u00a0cd", "\x1fab ab\x00", "ab"]
    # ASCII white space alone parts words, and A to Z alone are lower-cased.
    plain = [[*(t or "").encode().lower().split(), b""] for t in texts]
    for part in (slice(0, None), slice(3, 8)):
        keys, lengths = suffix_tree.word_keys(pa.array(texts, pa.string())[part])
        found = [w for t in plain[part] for w in t]
        assert list(lengths) == [len(t) for t in plain[part]] and len(keys) == len(found)
        assert len({*zip(keys.tolist(), found)}) == len({*keys.tolist()}) == len({*found})


def test_suffix_tree_predictions_sum_to_one(spark):
    rows = [(i, sentence(i % 5, 12)) for i in range(40)]
    taught = docs_of(spark, rows)
    tree, values = suffix_tree.train_suffix_tree(taught.select("text"))
    value = {r["key"]: r for r in values.collect()}
    known = sorted({w for _, t in rows for w in t.lower().split()})
    unseen = math.log10(0.1 / tree.total)

    def row(*sequence):
        """The value of the last word after the ones before it; an empty one is the end that closes any text."""
        _, keys = suffix_tree.sequence_keys(pa.array([" ".join(w for w in sequence if w)]), 2)
        return value.get(int(keys[len(sequence) - 1][len(sequence) - 1]))

    root = {w: 10 ** (row(w)["base"] + unseen) for w in (*known, "")}
    assert sum(row(w)["rest"] != 0 for w in known) > 10
    for context in known:
        rest = 10 ** row(context)["rest"]
        mass = sum(p * rest * 10 ** (pair["own"] if (pair := row(context, w)) else 0) for w, p in root.items())
        assert mass + (1 - sum(root.values())) * rest == pytest.approx(1, abs=1e-6)


def test_suffix_tree_keeps_contexts_however_large_the_corpus(spark):
    large = spark.range(60).selectExpr("repeat('filler ', 100000) AS text")
    few = docs_of(spark, [(i, "quartz lantern") for i in range(5)])
    tree, values = suffix_tree.train_suffix_tree(large.unionByName(few.select("text")))
    got = suffix_tree.score_texts(few, tree, values).first()
    assert got["score"] > got["base_score"] + 5


def test_suffix_tree_counts_every_frequent_sequence_a_part_of_them_at_a_time(spark, monkeypatch):
    rows = [(i, "to " + sentence(i % 7).replace("stone", "to stone")) for i in range(60)] + [(60, None), (61, "to to to to to")]
    taught = docs_of(spark, rows).select("text")
    of_texts = (suffix_tree.sequence_keys(pa.array([t], pa.string()), 4)[1][1:] for _, t in rows)
    plain = Counter(k for lengths in of_texts for keys in lengths for k in keys.tolist() if k)
    counted, materialize = [], suffix_tree.materialize

    def write(table, name):
        written = materialize(table, name)
        if name == "followers":
            counted.append({r["key"]: r["n"] for r in written.collect()})
        return written

    monkeypatch.setattr(suffix_tree, "materialize", write)
    whole = suffix_tree.train_suffix_tree(taught)[1].collect()
    counted.clear()
    for name, value in {"TOKENS_PER_PART": 1, "TOKENS_PER_RANGE": 50, "SPREAD_SHARE": 0.02, "HELD": 300, "GROUP": 8}.items():
        monkeypatch.setattr(suffix_tree, name, value, raising=False)
    assert_same_rows(suffix_tree.train_suffix_tree(taught)[1].collect(), whole)
    found = [pair for table in counted for pair in table.items()]
    assert sorted(found) == sorted((k, n) for k, n in plain.items() if n >= suffix_tree.MIN_COUNT)
    # Three lengths are counted; none of them is ever held whole.
    assert max(map(len, counted)) < len(found) / 3


def test_suffix_tree_stores_the_lookups_of_one_part_of_the_texts_at_a_time(spark, monkeypatch):
    rows = [(i, sentence(i % 7)) for i in range(60)] + [(None, sentence(1)), (60, None), (61, ""), (7, sentence(0)), (7, sentence(0))]
    docs = docs_of(spark, rows)
    tree, values = suffix_tree.train_suffix_tree(docs.select("text"))
    held, most = {}, []

    def write(table, name):
        written = materialize(table, name)
        if name == "text-scores":
            held[id(written)] = written.count()
            most.append(sum(held.values()))
        return written

    def remove(*tables):
        for table in tables:
            held.pop(id(table), None)
        discard(*tables)

    materialize, discard = suffix_tree.materialize, suffix_tree.discard
    monkeypatch.setattr(suffix_tree, "materialize", write)
    monkeypatch.setattr(suffix_tree, "discard", remove)
    # No sequence is held by the tasks, so that all are looked up.
    tree.keys, tree.values = tree.keys[:0], tree.values[:, :0]
    whole = suffix_tree.score_texts(docs, tree, values).collect()
    assert not held and most == [len(rows)]
    most.clear()
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_PART", 1)
    assert_same_rows(suffix_tree.score_texts(docs, tree, values).collect(), whole)
    assert not held and len(most) == suffix_tree.PARTS and max(most) < len(rows) / 2


def test_ordinal_grades_rise_and_toxic_texts_go(spark):
    # Made-up insults for the test.
    rows = [(i, sentence(i, 60) + (" grumbleface" if i % 4 == 0 else "") + (" snotgoblin wretch" if i % 8 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs_of(spark, rows), labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs_of(spark, rows), model).collect()}
    assert all(got[i]["toxic"] == (i % 4 == 0) for i in range(300, 400))
    assert got[304]["severity"] > got[300]["severity"] > got[301]["severity"]
    assert toxicity.drop_toxic(docs_of(spark, rows), model).count() == 300


def test_passages_with_edits_are_found_and_clean_texts_are_not(spark):
    chance, items = random.Random(2), [(i, sentence(100 + i, 25)) for i in range(8)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows, expected = [(0, sentence(0, 300))], set()
    for i, text in items:
        letters = list(text)
        for _ in range(i):
            letters[chance.randrange(len(letters))] = "q"
        rows.append((i + 1, f"{sentence(50 + i, 90)}. {''.join(letters).upper()}, {sentence(70 + i, 90)}"))
        expected.add((i + 1, i))
    found = contamination.find_passages(docs_of(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and all(r["edits"] <= r["item_id"] for r in found)
    assert [r["doc_id"] for r in contamination.drop_contaminated(docs_of(spark, rows), benchmark).collect()] == [0]


def test_banded_alignment_equals_full_edit_distance():
    def full(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    chance = random.Random(9)
    for _ in range(200):
        a = bytes(chance.choice(b"abc") for _ in range(12))
        b = bytes(chance.choice(b"abc") for _ in range(12))
        exact, banded = full(a, b), contamination.banded_edits(a, b, 12, 24)
        assert banded is not None and exact <= banded <= 12
    assert contamination.banded_edits(b"abcdef", b"abxdef", 2, 4) == 1


def test_main_text(spark):
    # A made-up page with the parts that surround an article.
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="ad">Buy this now, it is the best thing you can buy.</div>
    <article><h1>Title &amp; more</h1><p>First  <b>bold</b> line.<br>Goes on<p>Second.<div class="comments"><p>I object!</div>
    </article><aside>Other news</aside><form><p>Sign up</form><footer>&copy; us</footer>"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>Only text, but enough of it to be read.", "x"), (None, "u", "<nav>a</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {1: "Title & more\nFirst bold line. Goes on\nSecond.", 2: "", 3: "", 4: "Only text, but enough of it to be read.", None: ""}


def test_main_text_outside_articles():
    # Made-up pages: a body beside a teaser, and one without an article element.
    body = [f"Paragraph {i} " + "tells a good deal about the harbour and its boats. " * 5 for i in range(4)]
    whole = ["A title of some forty characters in all", *(p.strip() for p in body), "A last paragraph of about sixty characters closes the text."]
    text = f"<h1>{whole[0]}</h1>" + "".join(f"<p>{p}</p>" for p in whole[1:])
    teaser = "<article><h3>Other news</h3><p>A short teaser for another story.</p></article>"
    menu = "<nav><a href=x>Home</a></nav>"
    for page in (f"{menu}<div>{text}</div>{teaser}", f'{menu}<div>{text}</div><div class="related">{teaser * 9}</div>', f"{menu}<div>{text}</div>"):
        assert html_text.main_text(page).split("\n") == whole
    assert html_text.main_text(f'{menu}<div class="related">{teaser}</div>') == "Other news\nA short teaser for another story."
