"""Rearrange texts for fill-in-the-middle training.

A text is cut in three at word borders and written with its middle last, so that
a left-to-right model learns to fill gaps. One regular expression per text does
the cutting: its quantifiers hold the numbers of words in the prefix and the
middle, and a single match captures all three parts. The quantifiers are
possessive, so a text of any length is matched in one pass without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlift.llm.common import read_table

SEED = 42
# Percent of texts that are rearranged, and of these, percent that start with their suffix.
RATE = 50
SUFFIX_FIRST = 80
# A word with the white space before it, or the white space that ends a text.
UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"

PLAIN, PREFIX_FIRST, SUFFIX_BEFORE = "plain", "psm", "spm"
# How each form arranges prefix ($1), middle ($2) and suffix ($3), and how it is read back.
LAYOUTS = {PREFIX_FIRST: "<P>$1<S>$3<M>$2", SUFFIX_BEFORE: "<S>$3<P>$1<M>$2"}
READERS = {
    PREFIX_FIRST: (r"(?s)\A<P>(.*?)<S>(.*?)<M>(.*)\z", "$1$3$2"),
    SUFFIX_BEFORE: (r"(?s)\A<S>(.*?)<P>(.*?)<M>(.*)\z", "$2$3$1"),
}


def _draw(digest: Column, number: int) -> Column:
    """The digest's eight-digit group of that number as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = SEED,
    rate: int = RATE,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Each text rearranged, or left plain.

    Columns: the key, ``n`` (words, white space at the end counting as one),
    ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and
    ``middle_chars`` (NULL if plain) and ``output``. Cuts and forms depend only
    on the seed and the key, so a repeated run gives the same result, and rows
    with one key are cut alike. A NULL text counts as empty; an empty text, and
    one that holds a marker itself, stays plain. A NULL key draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), content.alias("text"), digest.alias("digest"))
    marked = F.col("text").contains("<P>") | F.col("text").contains("<S>") | F.col("text").contains("<M>")
    stays = (F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= rate)
    form = F.when(stays, PLAIN).when(_draw(F.col("digest"), 3) % 100 < suffix_first, SUFFIX_BEFORE).otherwise(PREFIX_FIRST)
    rows = rows.select("*", form.alias("form"), F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n"))
    cuts = [_draw(F.col("digest"), i) % (F.col("n") + 1) for i in (0, 1)]
    rows = rows.select("key", "text", "form", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    layout = F.when(F.col("form") == PREFIX_FIRST, LAYOUTS[PREFIX_FIRST]).otherwise(LAYOUTS[SUFFIX_BEFORE])
    output = F.when(F.col("form") == PLAIN, F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    rows = rows.select("key", "n", "form", output.alias("output"))
    # No part holds a marker, so the markers' places give the parts' lengths.
    after_prefix = F.when(F.col("form") == PREFIX_FIRST, F.instr("output", "<S>")).otherwise(F.instr("output", "<M>"))
    before_prefix = F.when(F.col("form") == PREFIX_FIRST, 1).otherwise(F.instr("output", "<P>"))
    rearranged = F.col("form") != PLAIN
    return rows.select(
        F.col("key").alias(key),
        "n",
        "form",
        F.when(rearranged, after_prefix - before_prefix - 3).cast("long").alias("prefix_chars"),
        F.when(rearranged, F.char_length("output") - F.instr("output", "<M>") - 2).cast("long").alias("middle_chars"),
        "output",
    )


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, read back from a rearranged one."""
    back = F.col(output)
    for name, (pattern, order) in READERS.items():
        back = F.when(F.col(form) == name, F.regexp_replace(output, pattern, order)).otherwise(back)
    return back


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document prepared for fill-in-the-middle training, given by checksums of output and restored text."""
    rows = fill_in_middle(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"),
    )
