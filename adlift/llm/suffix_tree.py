"""Score texts with a probabilistic suffix tree over words.

The root predicts a word by its smoothed frequency. A longer context (the last
one, two or three words) gets a state of its own if some word follows it
clearly more or less often than it follows the context without its first word;
such words have their own probability there, and all others share the rest in
the proportions of the shorter context. A word is predicted by the state of the
longest suffix of what precedes it.

The logarithm of a prediction is a sum: the word's frequency, the share that
each context leaves to the shorter one, and a correction for each sequence that
has its own probability. So every sequence of up to four words has one value,
and a text's score is the sum over the sequences in it. The values are a table
that grows with the corpus; texts are joined to it. Tasks hold only the values
of the most frequent sequences, which would otherwise meet in one place, and a
bit filter of fixed size that spares most sequences without a value the join.
Texts are joined a part at a time: what a text asks for takes several times its
own size on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlift.llm.common import in_fold, read_table
from adlift.session import discard, materialize, removing_shuffles

# Least count of a context, and of a context with its next word, that can have a state.
MIN_COUNT = 4
MAX_CONTEXT = 3
# A context is retained if a word's count differs from the expected one by this factor and chi-squared statistic.
RATIO = 1.25
CHI_SQUARED = 10.8
# Weight, in tokens, of the shorter context's prediction.
SMOOTHING = 5.0
# About so many of the most frequent sequences are looked up without a join, each in the slot that its key names.
HOT = 1_000_000
SLOTS = 1 << 22
FILTER_BITS = 1 << 27
# Sequences are counted and texts scored in this many parts, or in fewer if there are less than this many training tokens
# for each. More parts would take less disk, but each one reads all texts or shuffles all values again.
PARTS = 4
TOKENS_PER_PART = 100_000_000
# Texts handled together, and sequences that a counting task holds before it emits them.
GROUP = 256
HELD = 2_000_000
# Sequences are counted in one range of contexts for this many tokens. Contexts that make up at least this share of all
# tokens, ten thousand at most, are spread over the ranges.
TOKENS_PER_RANGE = 500_000
SPREAD_SHARE = 1e-4

# What each byte adds to the key of its word: a random odd number, one for both cases of A to Z, 0 for white space.
_LETTERS = np.random.default_rng(42).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_LETTERS[list(b" \t\n\v\f\r")] = 0
# The weight of a byte is this to the power of its place; the second number undoes one place.
_PLACE = 0xD6E8FEB86659FD93
_BACK = pow(_PLACE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
# The end of a text is a token of its own.
END_KEY = np.uint64(0x632BE59BD9B4E019)


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64, kept for the next block of texts."""
    if n > len(_powers.get(base, ())):
        factors = np.full(n + n // 4, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ keys >> np.uint64(29)


def _joined(contexts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Keys of sequences from those of all but their last and all but their first word."""
    return _mixed(contexts.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + endings.view(np.uint64))


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of the texts' words, each text closed by the end, and how many each text has.

    A word is a run of bytes without ASCII white space, A to Z lower-cased; its key is a
    polynomial of its bytes. All words of all texts are summed at once.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    letters = _LETTERS[data]
    inside = letters != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = inside[first]
    begins = np.flatnonzero(begins)
    keys = begins.astype(np.uint64)
    if len(begins):
        letters *= _powers_of(_PLACE, len(data))
        keys = _mixed(np.add.reduceat(letters, begins) * _powers_of(_BACK, len(data))[begins])
    ends = np.searchsorted(begins, bounds[1:])
    return np.insert(keys, ends, END_KEY), np.diff(ends, prepend=0) + 1


def sequence_keys(texts: pa.Array, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text starts, and for one word, two words, ... the 64-bit keys of the sequences ending at each token.

    The key is 0 where a sequence would begin before its text.
    """
    one, lengths = word_keys(texts)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(one)) - np.repeat(starts, lengths)
    keys = [one]
    for n in range(1, longest):
        longer = _joined(np.concatenate([one[:1], keys[-1][:-1]]), keys[-1])
        keys.append(np.where(place >= n, longer, np.uint64(0)))
    return starts, [k.view(np.int64) for k in keys]


def key_filter(table: DataFrame) -> np.ndarray:
    """A bit for every ``key`` of the table; different keys may share one."""
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = table.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter's table lacks."""
    return (bits[(keys & (FILTER_BITS - 1)) >> 6] >> (keys & 63) & 1).astype(bool)


class Slots:
    """Finds keys by their last bits. Of keys that agree in these only the last is found."""

    def __init__(self, keys: np.ndarray):
        self.place = np.zeros(SLOTS, np.int32)
        self.place[keys & (SLOTS - 1)] = np.arange(len(keys))
        self.keys = np.append(keys, 0)[self.place]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are there, and where those stand."""
        slots = keys & (SLOTS - 1)
        there = self.keys[slots] == keys
        return there, self.place[slots[there]]


class SuffixTree:
    """What tasks hold of a tree, of bounded size; the values of all sequences are a table."""

    def __init__(self, tokens: int, total: float, bits: np.ndarray, hot: pa.Table):
        self.tokens, self.total, self.bits = tokens, total, bits
        # The most frequent come last, so that they are found.
        order = np.argsort(hot["n"].to_numpy(), kind="stable")
        self.keys = hot["key"].to_numpy()[order]
        self.values = np.stack([hot[c].to_numpy()[order] for c in ("known", "base", "gain")]) if len(order) else np.zeros((3, 0))


def _in_blocks(batches: Iterator[pa.RecordBatch], find: Callable[[pa.Array], np.ndarray]) -> Iterator[np.ndarray]:
    """What ``find`` returns for the texts, put together until a task holds enough."""
    blocks, held = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, GROUP):
            blocks.append(find(batch.column(0).slice(at, GROUP)))
            held += blocks[-1].shape[-1]
            if held > HELD:
                yield np.concatenate(blocks, axis=-1)
                blocks, held = [], 0
    if held:
        yield np.concatenate(blocks, axis=-1)


def _count_words(texts: DataFrame) -> DataFrame:
    """The ``key`` of each word and its count ``n``."""

    def run(batches):
        for words in _in_blocks(batches, lambda part: word_keys(part)[0].view(np.int64)):
            keys, n = np.unique(words, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _parts(tokens: int) -> int:
    return min(PARTS, 1 + tokens // TOKENS_PER_PART)


def _count_followers(texts: DataFrame, length: int, shorter: DataFrame, tokens: int) -> list[DataFrame]:
    """Tables of the frequent sequences of a length: ``key``, count ``n``, and the keys of all but the last and all but the first word.

    ``shorter`` holds the frequent sequences one word shorter. Tasks count what they hold and send it
    on as lists ordered by context, one for each range of contexts: a context is then stored about
    once for all its followers, and the sequence's own key not at all. Each table has a part of the contexts.
    """
    bits = key_filter(shorter)
    spread = np.sort(shorter.where(F.col("n") >= max(1.0, tokens * SPREAD_SHARE)).select("key").toArrow()["key"].to_numpy())
    parts = _parts(tokens)
    ranges = 1 + tokens // parts // TOKENS_PER_RANGE
    bounds = np.array([(i << 64) // ranges - (1 << 63) for i in range(1, ranges)], np.int64)

    def run(part: int, batches):
        def find(some: pa.Array) -> np.ndarray:
            _, keys = sequence_keys(some, length)
            frequent = may_hold(bits, keys[-2])
            in_part = keys[-2][:-1] % parts == part
            wanted = np.flatnonzero((keys[-1][1:] != 0) & frequent[:-1] & frequent[1:] & in_part)
            return np.stack([keys[-2][wanted], keys[-2][wanted + 1]])

        return map(listed, _in_blocks(batches, find))

    def listed(block: np.ndarray) -> pa.RecordBatch:
        contexts, endings = block
        # The followers of a context in very many places are dealt by their ending.
        dealt_by = np.where(np.append(spread, 0)[np.searchsorted(spread, contexts)] == contexts, endings, contexts)
        keys = _joined(contexts, endings)
        order = np.lexsort((keys, dealt_by))
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n = np.diff(first, append=len(order)).astype(np.int32)
        order = order[first]
        ends = np.concatenate([[0], np.searchsorted(dealt_by[order], bounds), [len(order)]]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(a)) for a in (contexts[order], endings[order], n)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(ranges)), *lists], names=["range", "contexts", "endings", "counts"])

    def merge(lists: pa.Table) -> pa.Table:
        contexts, endings, n = (lists[c].combine_chunks().flatten().to_numpy() for c in ("contexts", "endings", "counts"))
        keys = _joined(contexts, endings)
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else first
        enough = n >= MIN_COUNT
        at = order[first[enough]]
        return pa.table({"key": keys[at].view(np.int64), "context": contexts[at], "ending": endings[at], "n": n[enough]})

    def count_part(part: int) -> DataFrame:
        lists = texts.mapInArrow(partial(run, part), "range long, contexts array<long>, endings array<long>, counts array<int>")
        return materialize(lists.groupBy("range").applyInArrow(merge, "key long, context long, ending long, n long"), "followers")

    return [count_part(part) for part in range(parts)]


def _add_level(followers: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The followers with ``logp`` in their context and ``own``, and the contexts that have a state, with ``rest``.

    ``shorter`` has the ``key``, ``n`` and ``logp`` of all frequent sequences one word shorter.
    """
    sizes = shorter.select(F.col("key").alias("context"), F.col("n").alias("size"))
    parents = shorter.select(F.col("key").alias("ending"), F.col("logp").alias("before"))
    expected = F.col("size") * F.col("parent")
    ratio = F.col("n") / expected
    split = ((ratio >= RATIO) | (ratio <= 1 / RATIO)) & (F.pow(F.col("n") - expected, 2) >= CHI_SQUARED * expected)
    share = (F.col("n") + SMOOTHING * F.col("parent")) / (F.col("size") + SMOOTHING)
    joined = followers.join(parents, "ending").join(sizes, "context").withColumn("parent", F.pow(F.lit(10.0), "before"))
    judged = joined.withColumn("share", F.when(split, share)).withColumn("taken", F.when(split, F.col("parent")))
    in_context = Window.partitionBy("context")

    def left(part: str) -> Column:
        return F.greatest(1 - F.sum(part).over(in_context), F.lit(1e-9))

    named = judged.withColumn("rest", F.when(F.count("share").over(in_context) > 0, F.log10(left("share") / left("taken"))))
    passed_on = F.col("before") + F.coalesce("rest", F.lit(0.0))
    logp = F.coalesce(F.log10("share"), passed_on)
    predictions = named.select("key", "n", logp.alias("logp"), (logp - passed_on).alias("own"), "context", "size", "rest")
    predictions = materialize(predictions, "predictions")
    states = predictions.where("rest is not null").groupBy(F.col("context").alias("key"))
    return predictions, states.agg(F.first("size").alias("n"), F.first("rest").alias("rest"))


def train_suffix_tree(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """A tree from a column of texts, and the table of its values.

    The table has a sequence's ``key``, its count ``n``, ``known`` (1 for a
    word), ``base`` (how much more probable a word is than an unseen one),
    ``own`` (the correction of its last word's prediction) and ``rest`` (what it
    leaves to the shorter context for the next word). NULL texts count as empty
    ones; without any text the root knows no word.
    """
    with removing_shuffles(texts.sparkSession):
        return _train(texts)


def _train(texts: DataFrame) -> tuple[SuffixTree, DataFrame]:
    counts = materialize(_count_words(texts), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + 0.1 * (distinct + 1)
    columns = ("known", "base", "own", "rest")

    def valued(table: DataFrame, **given) -> DataFrame:
        return table.select("key", "n", *(given.get(c, F.lit(0.0)).alias(c) for c in columns))

    every = valued(counts, known=F.lit(1.0), base=F.log10((F.col("n") + 0.1) / 0.1))
    shorter = counts.where(F.col("n") >= MIN_COUNT).withColumn("logp", F.log10((F.col("n") + 0.1) / total))
    steps = [counts]
    for length in range(2, MAX_CONTEXT + 2):
        followers = _count_followers(texts, length, shorter, tokens)
        shorter, states = _add_level(reduce(DataFrame.unionAll, followers), shorter)
        discard(*followers)
        steps.append(shorter)
        every = every.unionByName(valued(shorter.where("own <> 0"), own=F.col("own"))).unionByName(valued(states, rest=F.col("rest")))
    table = materialize(every.groupBy("key").agg(F.max("n").alias("n"), *(F.sum(c).alias(c) for c in columns)), "sequence-values")
    discard(*steps)
    # Few counts differ, however many sequences there are.
    sizes = table.groupBy("n").agg(F.count("*").alias("sequences")).toArrow().sort_by([("n", "descending")])
    fitting = np.flatnonzero(np.cumsum(sizes["sequences"].to_numpy()) <= HOT)
    least = sizes["n"][int(fitting[-1])].as_py() if len(fitting) else tokens + 1
    hot = table.where(F.col("n") >= least).select("key", "n", "known", "base", (F.col("own") + F.col("rest")).alias("gain")).toArrow()
    return SuffixTree(tokens, total, key_filter(table), hot), table


def score_texts(docs: DataFrame, tree: SuffixTree, values: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of whole texts, the end of text included.

    Columns: the key, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by word frequency alone) and ``score`` (by the tree). One
    row per input row; a NULL or empty text is its end alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["row", "key", "n_tokens", "known", "base", "gain", "others"]

    def run(batches):
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 36
        held = Slots(tree.keys)
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                part = batch.slice(at, GROUP)
                starts, keys = sequence_keys(part.column(1), MAX_CONTEXT + 1)
                sums, others, owner = np.zeros((3, len(starts))), [], []
                lengths = np.diff(np.append(starts, len(keys[0])))
                text_of = np.repeat(np.arange(len(starts)), lengths)
                for found in keys:
                    asked = np.flatnonzero((found != 0) & may_hold(tree.bits, found))
                    hot, place = held.find(found[asked])
                    for i in range(3):
                        sums[i] += np.bincount(text_of[asked[hot]], tree.values[i][place], len(starts))
                    others.append(found[asked[~hot]])
                    owner.append(text_of[asked[~hot]])
                owner = np.concatenate(owner)
                order = np.argsort(owner, kind="stable")
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(starts)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others)[order]))
                columns = [pa.array(np.arange(row, row + len(starts))), part.column(0), pa.array(lengths), *map(pa.array, sums), lists]
                row += len(starts)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"row long, key {kind}, n_tokens long, known double, base double, gain double, others array<long>"
    values = values.select("key", "known", "base", (F.col("own") + F.col("rest")).alias("gain"))

    def score_part(part: DataFrame) -> DataFrame:
        listed = materialize(part.select(key, text).mapInArrow(run, schema), "text-scores")
        joined = listed.select("row", F.explode("others").alias("key")).join(values, "key")
        looked_up = joined.groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "gain")))
        both = listed.drop("others").join(looked_up, "row", "left")
        known, base, gain = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("known", "base", "gain"))
        base = base + F.col("n_tokens") * float(np.log10(0.1 / tree.total))
        columns = known.cast("long").alias("n_known"), base.alias("base_score"), (base + gain).alias("score")
        scores = materialize(both.select(F.col("key").alias(key), "n_tokens", *columns), "scores")
        discard(listed)
        return scores

    parts = _parts(tree.tokens)
    part_of = F.pmod(F.xxhash64(key), F.lit(parts))
    with removing_shuffles(docs.sparkSession):
        return reduce(DataFrame.unionAll, [score_part(docs.where(part_of == i)) for i in range(parts)])


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of nine tenths of the corpus; the rest is marked as held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 10, 0)
    tree, values = train_suffix_tree(docs.where(~held_out).select("text"))
    scores = score_texts(docs, tree, values)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
