"""Find the licences a text declares, by recognising licence sentences.

A text is cut into sentences, each is normalised and mapped to the identifiers
of the known licence phrases in it, and the sequence of identifiers is matched against
ordered rules: a rule consumes its sentences, so the more specific licence wins
over a more general one that shares sentences with it.

Everything is a projection of Spark's own functions: one pass over the texts,
no shuffle, and no state beyond the row at hand.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import read_table

# Known licence sentences: identifier, and the phrase that marks the sentence
# after normalisation (lower case, letters, digits, dots and dashes, single
# spaces). Phrases are regular expressions. A sentence has every identifier whose
# phrase occurs, so a phrase leaves out what a more specific one covers.
_SPDX = r"spdx-license-identifier (?:[a-z0-9.-]+ (?:or|and|with) )*"
# Licences that have a tag of their own name.
TAGGED = (
    "MIT", "Apache-2.0", "BSD-4-Clause", "BSD-3-Clause", "BSD-2-Clause", "ISC", "AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "GPL-3.0",
    "GPL-2.0", "MPL-2.0", "EPL-2.0", "BSL-1.0", "Zlib", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0",
    "CC-BY-SA-4.0", "CC-BY-SA-3.0", "CC-BY-4.0", "CC0-1.0", "Unlicense",
)
# A version belongs to the licence named last before it.
_VERSION = r"\b(?:(?!licen[cs]e).)*\b(?:version|v) ?"
SENTENCES = (
    *((f"spdx-{name}", rf"{_SPDX}{name.lower()}\b") for name in TAGGED),
    ("mit-short", r"\blicen[cs]ed?(?: under| is)?(?: the)? mit\b(?! licen[cs]e)"),
    ("gpl3-short", r"\bgpl ?v ?3"),
    ("gpl2-short", r"\bgpl ?v ?2"),
    ("agpl3", rf"gnu affero general public license{_VERSION}3"),
    ("lgpl3", rf"gnu lesser general public license{_VERSION}3"),
    ("lgpl21", rf"gnu lesser general public license{_VERSION}2\.1"),
    ("gpl3", rf"gnu general public license{_VERSION}3"),
    ("gpl2", rf"gnu general public license{_VERSION}2"),
    (
        "gpl-any",
        rf"\bgnu (?:general public license\b(?!{_VERSION}[23])|affero general public license\b(?!{_VERSION}3)"
        rf"|lesser general public license\b(?!{_VERSION}(?:3|2\.1))|library general public license\b)",
    ),
    ("apache2", r"\bapache license,? (version |v)?2\.0"),
    ("apache2-use", r"you may not use this (file|work) except in compliance with the license"),
    ("apache2-copy", r"you may obtain a copy of the license at"),
    ("as-is-law", r"unless required by applicable law or agreed to in writing"),
    ("mpl2", r"mozilla public license,? (version |v)?2\.0"),
    ("epl2", r"eclipse public license,? (version |v|- v )?2\.0"),
    ("boost1", r"boost software license,? (- )?version 1\.0"),
    ("mit", r"\bmit license\b"),
    ("mit-grant", r"permission is hereby granted,? free of charge,? to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice.* shall be included in all copies"),
    ("isc", r"\bisc license\b"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd3-name", r"bsd 3-clause|3-clause bsd|new bsd license|modified bsd license"),
    ("bsd2-name", r"bsd 2-clause|2-clause bsd|simplified bsd license"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-advert", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-endorse", r"neither the names? of .* may be used to endorse or promote products"),
    ("cc-by-nc-nd4", r"\bcc by-nc-nd 4\.0|attribution-noncommercial-noderivatives 4\.0"),
    ("cc-by-nc-sa4", r"\bcc by-nc-sa 4\.0|attribution-noncommercial-sharealike 4\.0"),
    ("cc-by-nc4", r"\bcc by-nc 4\.0|attribution-noncommercial 4\.0"),
    ("cc-by-nd4", r"\bcc by-nd 4\.0|attribution-noderivatives 4\.0"),
    ("cc-by-sa4", r"\bcc by-sa 4\.0|attribution-sharealike 4\.0"),
    ("cc-by-sa3", r"\bcc by-sa 3\.0|attribution-sharealike 3\.0"),
    ("cc-by4", r"\bcc by 4\.0|creative commons attribution 4\.0"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", r"(?<!unencumbered software )\b(released|placed|dedicated) (in|into|to) the public domain"),
    ("reserved", r"\ball rights reserved\b"),
)

# Ordered rules: licence, and the identifiers that must follow one another.
RULES = (
    ("Apache-2.0", ("apache2", "apache2-use", "apache2-copy", "as-is-law")),
    ("Apache-2.0", ("apache2", "apache2-use", "apache2-copy")),
    ("Apache-2.0", ("apache2", "apache2-use")),
    ("MIT", ("mit", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc", "isc-grant")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd3-name", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd2-name", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc",)),
    ("BSD-3-Clause", ("bsd3-name",)),
    ("BSD-2-Clause", ("bsd2-name",)),
    ("AGPL-3.0", ("agpl3",)),
    ("LGPL-3.0", ("lgpl3",)),
    ("LGPL-2.1", ("lgpl21",)),
    ("GPL-3.0", ("gpl3", "gpl-any")),
    ("GPL-3.0", ("gpl3",)),
    ("GPL-2.0", ("gpl2", "gpl-any")),
    ("GPL-2.0", ("gpl2",)),
    ("GPL", ("gpl-any",)),
    ("MPL-2.0", ("mpl2",)),
    ("EPL-2.0", ("epl2",)),
    ("BSL-1.0", ("boost1",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd4",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc4",)),
    ("CC-BY-ND-4.0", ("cc-by-nd4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa4",)),
    ("CC-BY-SA-3.0", ("cc-by-sa3",)),
    ("CC-BY-4.0", ("cc-by4",)),
    ("CC0-1.0", ("cc0",)),
    ("Unlicense", ("unlicense",)),
    ("Public-Domain", ("public-domain",)),
    ("MIT", ("mit-short",)),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-2.0", ("gpl2-short",)),
    *((name, (f"spdx-{name}",)) for name in TAGGED),
    ("Proprietary", ("reserved",)),
)
# A licence of this family makes the mention of the family alone superfluous.
FAMILY = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

# Every known sentence holds one of these strings, so other texts need no sentences.
MARKERS = (
    "licens", "licenc", "permission", "redistribution", "copyright", "compliance", "advertising", "endorse",
    "applicable law", "cc0", "cc by", "cc-by", "creative commons", "attribution-", "public domain", "rights reserved",
    "-clause", "gplv", "gpl v",
)
# Sentences also start where a line opens with the usual first word of a notice.
OPENERS = r"licen[cs]ed|released|distributed|copyright|spdx|permission|redistribution|neither|all rights|unless"


def _has_marker(text: Column) -> Column:
    """Whether a marker occurs in any case; the text is lowered once for all markers."""
    return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, (F.contains(t, F.lit(m)) for m in MARKERS)))


def _sentences(text: Column) -> Column:
    """Normalised sentences that hold a marker word; comment leaders and line wraps are removed."""
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+)[ \t]?", "")
    # A colon after the word licence, and a semicolon before the version, do not end a sentence.
    stops = r"[.!?]+(?=\s|$)|;+(?=\s|$)(?!\s+either\s+version)|(?<!(?i:licen[cs]e|license-identifier)\s{0,3}):+(?=\s|$)"
    cut = F.split(plain, rf"{stops}|\n\s*\n|\n(?=\s*(?i:{OPENERS})\b)")
    marked = F.filter(cut, _has_marker)
    return F.transform(marked, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}.-]+", " ")))


def _identifiers(sentence: Column) -> Column:
    """All identifiers of a sentence; reserved rights count only where it names no licence."""
    named = F.array(*(F.when(sentence.rlike(phrase), identifier) for identifier, phrase in SENTENCES if identifier != "reserved"))
    reserved = F.when(sentence.rlike(dict(SENTENCES)["reserved"]), F.array(F.lit("reserved"))).otherwise(F.array().cast("array<string>"))
    return F.transform(
        F.array(F.array_compact(named)), lambda found: F.when(F.size(found) > 0, found).otherwise(reserved)
    )[0]


def _apply_rules(identifiers: Column) -> Column:
    """Licences whose identifier sequence occurs, in rule order; each rule consumes what it matched."""
    rules = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for n, ids in RULES))
    start = F.struct(
        F.concat(F.lit(" "), F.array_join(identifiers, "  "), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["ids"], F.lit(" | "))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    def finish(state: Column) -> Column:
        exact = F.arrays_overlap(state["found"], F.array(*map(F.lit, FAMILY)))
        return F.when(exact, F.array_remove(state["found"], "GPL")).otherwise(state["found"])

    return F.array_distinct(F.aggregate(rules, start, step, finish))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences declared in each text.

    Returns one row per input row: the key, ``licenses`` (distinct, in rule
    order), ``sentence_ids`` (identifiers of the known sentences in text order)
    and ``n_unknown`` (sentences that name a licence but match no known one).
    A NULL, empty or unmarked text has empty arrays and zero; repeated rows and
    NULL keys are kept as they are; other columns are ignored.
    """
    none = F.array().cast("array<string>")
    marked = docs.select(
        F.col(key), F.when(_has_marker(F.col(text)), _sentences(F.col(text))).otherwise(none).alias("_sentences")
    )
    named = marked.select(
        F.col(key),
        F.transform("_sentences", lambda s: F.struct(s.alias("text"), _identifiers(s).alias("ids"))).alias("_named"),
    )
    known = named.select(
        F.col(key),
        F.flatten(F.transform("_named", lambda s: s["ids"])).alias("sentence_ids"),
        F.size(F.filter("_named", lambda s: (F.size(s["ids"]) == 0) & s["text"].rlike(r"\blicen[cs]ed?\b"))).alias("n_unknown"),
    )
    licenses = F.when(F.size("sentence_ids") > 0, _apply_rules(F.col("sentence_ids"))).otherwise(none)
    return known.select(F.col(key), licenses.alias("licenses"), "sentence_ids", "n_unknown")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document of the corpus declares, to keep or drop it by its terms."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
