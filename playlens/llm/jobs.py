"""Ready-to-run jobs over the text tables of a folder: each takes ``(spark, folder)``.

The folder holds ``documents``, ``embeddings``, ``pages`` and ``benchmark`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import (decontamination, html_text, language, language_model, mixing, near_copies, perplexity, secrets,
                          tokens, vector_copies, warc)

#: The rank file below the folder that TOKENIZER_DIR names, and the id that ends a text in it.
RANK_FILE, END_ID = "byte_bpe_multi_50k.tiktoken", 50256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of an id, by the CRC-32 of its text; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def tokenizer_ranks() -> dict[bytes, int]:
    return tokens.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copied documents."""
    return near_copies.near_copy_classes(table(spark, folder, "documents"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as shards of token sequences in training order; the rows of what was written."""
    return tokens.token_shards(table(spark, folder, "documents"), tokenizer_ranks(), END_ID)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items that they contain."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    labelled = docs.where(~held_out)
    dictionaries = language.learn_dictionaries(labelled)
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries,
                                       min_margin=language.learn_margin(labelled, dictionaries))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in an order that keeps every source at its target weight."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def page_archive_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record as read back from normalised web archives."""
    records = warc.archive_pages(table(spark, folder, "pages"))
    page_id, refers_to = [F.nullif(F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long")
                          for c in ("record_id", "refers_to")]
    return records.select(page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          refers_to.alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def vector_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copied vectors within each label."""
    return vector_copies.vector_copy_classes(table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    part = fold("doc_id", 7)
    return language_model.score_texts(table(spark, folder, "documents"), held_out=part == 2, tuning=part == 3,
                                      class_column="lang")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1")
    return perplexity.classify_quality(table(spark, folder, "documents"), good)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds, where they are, and a digest of those found by plain patterns."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    plain = ("assign", "access", "hex")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in plain],
                        F.sha2(listed(of_kinds(*plain)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
