"""Turn a crawled corpus into packed training sequences.

``STAGES`` lists the steps in order. Each is a function of the session, the
documents that the step before kept, and the folder of tables; all but the last
return documents with the columns they came with.

Rows count one by one, so repeated rows are treated alike until one of them stays
as a near duplicate. A NULL or empty text is in no known language and goes in the
first step. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlift.llm import contamination, language, packing, simhash, tokens, toxicity
from adlift.llm.common import read_table
from adlift.session import materialize

# Held-out documents in a taught language score at least 0.40; of those in a language left out of the
# profiles, 94 % score under 0.35. Shorter texts score higher in either case.
MIN_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep texts in one of the corpus's languages; profiles are learned from its labelled documents."""
    profiles = language.load_profiles(language.learn_profiles(docs))
    return language.keep_known_languages(docs, profiles, MIN_LANGUAGE_SCORE)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic texts, by a model learned from the labelled documents."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of token ids."""
    return packing.pack(docs, tokens.tokenizer_path())


STAGES = [
    ("known_language", known_language),
    ("not_toxic", not_toxic),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("free_of_benchmarks", free_of_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``; every stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
