"""Removing benchmark items from training text: containment search by minimum shingle hashes.

An item is found inside a document, however long, when enough of the item's own shingles occur there.
Items are partitioned by their number of shingles; the size fixes how many of an item's smallest
shingle hashes (its bottom-k MinHash sketch) must be looked up so that a document holding the wanted share
of the item is certain to hold one of them. Documents that share such a hash are then
verified by counting the item's shingles in them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import small_side, stored

def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_rows(rows: DataFrame, key: Column, text: Column, size: int) -> DataFrame:
    """``key`` and the 64-bit ``hash`` of every run of ``size`` words; a shorter text is one shingle."""
    # Word hashes are a column of their own, so that a text is split once and not for each shingle.
    hashed = rows.select(key, F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("_words"))
    name, words = hashed.columns[0], F.col("_words")
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return hashed.where(F.size(words) > 0).select(name, F.explode(runs).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", shingle: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and the benchmark items they contain: ``doc_id, item_id, containment``.

    ``containment`` is the share of the item's distinct shingles that occur in the document, at least
    the threshold. Null and empty texts contain nothing and are contained in nothing. Rows that share
    an id count as one text made of all their shingles. Other columns are ignored.
    """
    items = (shingle_rows(benchmark, F.col(item_id).alias("_item"), F.col(text), shingle)
             .groupBy("_item").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
             .withColumn("size", F.size("hashes")))
    # Of `size` shingles, ceil(share * size) must occur; that many cannot all avoid the other ones plus one.
    depth = F.col("size") - F.ceil(F.col("size") * containment - 1e-9) + 1
    items = stored(items.withColumn("depth", depth.cast("int")), "benchmark-shingles")
    sketch = items.select("_item", F.explode(F.slice("hashes", F.lit(1), F.col("depth"))).alias("hash"))
    members = items.select("_item", "size", F.explode("hashes").alias("hash"))

    in_docs = shingle_rows(docs, F.col(doc_id).alias("_doc"), F.col(text), shingle)
    candidates = stored(in_docs.join(small_side(sketch), "hash").select("_doc", "_item").distinct(), "benchmark-candidates")
    wanted = candidates.select("_doc").distinct()
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text")).join(small_side(wanted), "_doc", "left_semi")
    found = (shingle_rows(texts, F.col("_doc"), F.col("_text"), shingle).join(small_side(members), "hash")
             .groupBy("_doc", "_item", "size").agg(F.countDistinct("hash").alias("shared")))
    return (found.join(candidates, ["_doc", "_item"], "left_semi")
            .withColumn("containment", F.col("shared") / F.col("size"))
            .where(F.col("containment") >= containment - 1e-9)
            .select(F.col("_doc").alias(doc_id), F.col("_item").alias(item_id), "containment"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark item; a document without an id is kept."""
    found = contained_items(docs, benchmark, doc_id=doc_id, **options).select(F.col(doc_id).alias("_found")).distinct()
    found = stored(found, "contaminated")
    return docs.join(small_side(found), F.col(doc_id) == F.col("_found"), "left_anti")
