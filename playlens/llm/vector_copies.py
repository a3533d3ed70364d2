"""Near-copied vectors by iterative quantisation (ITQ) and multi-index hashing.

ITQ learns rotations after which the signs of a vector's coordinates are balanced binary codes of
little quantisation error. Codes are cut into pieces, one hash table for each; near vectors agree
on some piece almost surely. Vectors that meet in a table are compared by the exact cosine of the originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import small_side, stored
from playlens.llm.components import connected_components

PIECE_BITS = 16
#: A bucket with more vectors is compared in pairs of blocks of about this size.
BLOCK_ROWS = 1000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, tables: int, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the projections (one row for each code bit) for ``tables`` pieces of code.

    The sample is centred and put on its principal axes (64 at most); each rotation starts at random
    and is refined in turns: quantise to signs, then solve for the rotation nearest to those.
    """
    x = unit_rows(sample)
    mean = x.mean(0)
    _, _, axes = np.linalg.svd(x - mean, full_matrices=False)
    axes = axes[:64]
    v, bits = (x - mean) @ axes.T, len(axes)
    random, found = np.random.default_rng(3), []
    while len(found) * bits < tables * PIECE_BITS:
        r, _ = np.linalg.qr(random.standard_normal((bits, bits)))
        for _ in range(steps):
            u, _, w = np.linalg.svd(np.where(v @ r >= 0, 1.0, -1.0).T @ v)
            r = (u @ w).T
        found.append((axes.T @ r).T)
    return mean, np.concatenate(found)[:tables * PIECE_BITS]


def code_pieces(vectors: np.ndarray, mean: np.ndarray, projections: np.ndarray) -> np.ndarray:
    """One 16-bit number for each vector and table."""
    signs = (unit_rows(vectors) - mean) @ projections.T >= 0
    return np.packbits(signs, axis=1).view(">u2").astype(np.int32)


def bucket_links(ids: np.ndarray, copies: np.ndarray, codes: np.ndarray, vectors: np.ndarray, side: np.ndarray,
                 table: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a bucket: linked vectors first met in this table, and the smallest id linked to it here.

    ``side`` tells the two blocks of a large bucket apart: 0 and 1 are compared with each other only, 2 with all.
    """
    x = unit_rows(vectors)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    if side.min() < 2:
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    first = ~(codes[a, :table] == codes[b, :table]).any(axis=1) if table else np.ones(len(a), bool)
    links = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
    least = ids.copy()
    while True:
        new = least.copy()
        np.minimum.at(new, a, least[b])
        if (new == least).all():
            return links, least
        least = new


def compare_buckets(rows: DataFrame, cosine: float) -> DataFrame:
    """``id, links, least`` from rows ``bucket, table, side, id, copies, codes, vector`` sorted by bucket in each partition."""
    columns = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])

    def matrix(column: pa.Array, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, table, side, ids, copies = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        codes, vectors = matrix(batch.column(5), np.int32), matrix(batch.column(6), np.float64)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        found = [(ids[s], *bucket_links(ids[s], copies[s], codes[s], vectors[s], side[s], int(table[s][0]), cosine))
                 for s in map(slice, [0, *cuts], [*cuts, len(bucket)])]
        id_, links, least = map(np.concatenate, zip(*found))
        some = (links > 0) | (least != id_)
        return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in (id_, links, least)], schema=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            both = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            bucket = both.column(0).to_numpy()
            last = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0  # the last bucket may go on
            if last:
                yield compare(both.slice(0, last))
            held = both.slice(last)
        if held is not None and len(held):
            yield compare(held)

    return rows.mapInArrow(run, "id long, links long, least long")


def vector_copy_classes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                        cosine: float = 0.98, tables: int = 32, sample_rows: int = 10_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector.

    Vectors are linked when their labels are equal and their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts a vector's links, ``component_id`` is the smallest id it is connected to, and
    ``kept`` marks that one. A vector without an id or label, null, of length zero or with a null or non-finite part
    links with nothing. Equal vectors are compared as one. Ids are whole numbers, and all vectors
    have the same size; repeated rows count as vectors of their own. An empty table gives no rows.

    The rotations are learnt from about ``sample_rows`` vectors; all vectors are indexed. No bucket is
    gathered whole: large ones are compared block by block.
    """
    v, l = F.col(embedding).cast("array<double>"), F.col(label)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(vec_id).isNotNull() & l.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)
    # Two hashes of vector and label stand for them from here on; an unusable vector has none.
    rows = vectors.select(F.col(vec_id), F.when(usable, F.xxhash64(v, l)).alias("h"),
                          F.when(usable, F.xxhash64(l, F.reverse(v))).alias("g"), v.alias("v"), F.xxhash64(l).alias("l"))
    same = stored(rows.where(F.col("h").isNotNull()).groupBy("h", "g").agg(
        F.min(F.col(vec_id).cast("long")).alias("rep"), F.count(vec_id).alias("copies"), F.first("v").alias("v"),
        F.first("l").alias("l")), "distinct-vectors")
    total = same.count()
    if not total:
        return rows.select(vec_id, F.lit(0).cast("long").alias("n_links"), F.col(vec_id).cast("long").alias("component_id"),
                           F.lit(True).alias("kept"))
    share = F.pmod("h", F.lit(1_000_000)) < max(1, round(1_000_000 * min(1.0, sample_rows / total)))
    sample = np.array([r[0] for r in same.where(share).select("v").collect()] or [same.select("v").first()[0]])
    model = vectors.sparkSession.sparkContext.broadcast(learn_rotations(sample, tables))

    @F.arrow_udf("array<int>")
    def pieces(column: pa.Array) -> pa.Array:
        found = code_pieces(column.flatten().to_numpy().reshape(len(column), -1), *model.value)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], np.int32), found.reshape(-1))

    coded = stored(same.withColumn("codes", pieces("v")), "coded-vectors")
    met = coded.select("rep", "l", F.posexplode("codes").alias("table", "code")).select(
        "rep", "table", F.xxhash64("l", "table", "code").alias("bucket"))
    sizes = met.groupBy("bucket").agg(F.count("rep").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    met = (met.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("own", own)
           .select("rep", "table", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("rep", "table", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                   F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side")))
    met = (met.join(coded.select("rep", "copies", "codes", "v"), "rep")
           .select("bucket", "table", "side", F.col("rep").alias("id"), "copies", "codes", "v")
           .repartition("bucket").sortWithinPartitions("bucket"))
    found = stored(compare_buckets(met, cosine).groupBy("id", "least").agg(F.sum("links").alias("links")), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (same.select("h", "g", "rep", "copies").join(links, F.col("rep") == links["id"], "left").drop("id")
               .join(groups, F.col("rep") == F.col("node"), "left")
               .select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "rep").alias("component_id")))
    classes = stored(classes.where("n_links > 0"), "vector-classes")
    component = F.coalesce("component_id", F.col(vec_id).cast("long"))
    return rows.select(vec_id, "h", "g").join(small_side(classes), ["h", "g"], "left").select(
        vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col(vec_id), F.lit(True)).alias("kept"))
