"""From raw documents to token shards: language, copies, benchmark items, mixing, tokens.

Each stage takes ``(spark, docs, folder)``, with ``folder`` holding the other tables, and returns
what the next one reads. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import decontamination, jobs, language, mixing, near_copies, tokens
from playlens.llm.common import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents without letters and those that fit two languages equally well."""
    dictionaries = language.learn_dictionaries(docs)
    found = language.identify_language(docs, dictionaries, min_margin=language.learn_margin(docs, dictionaries))
    return found.where(~F.col("lang_rejected")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that contain an item of the benchmark."""
    return decontamination.remove_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def in_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Interleaves the sources to their weights; a source short of its weight is read again."""
    return mixing.mix_sources(docs).select(*docs.columns)


def as_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the texts' tokens as shards of sequences in training order; returns the written rows."""
    return tokens.token_shards(docs, jobs.tokenizer_ranks(), jobs.END_ID)


STAGES = [
    ("language", known_language),
    ("near copies", without_copies),
    ("benchmark", without_benchmark),
    ("mixing", in_target_mix),
    ("tokens", as_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token shards of the folder's documents; every stage's result is stored before the next."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
