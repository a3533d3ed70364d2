"""Near-duplicate texts by Order MinHash, verified by banded alignment.

Order MinHash samples, for each of several hash functions, the few smallest occurrence-labelled k-mers of a
text and keeps them in their text order. Two texts agree on a sketch with a probability that follows
their edit similarity, as moving or repeating passages changes it too. Texts that agree on any
sketch are aligned word by word before they are linked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import small_side, stored
from playlens.llm.components import connected_components

POSITION_BITS = 24
TOP = np.uint64(2**64 - 1)
#: Sketches of up to so many texts have their pairs listed; those of larger ones are compared in blocks of texts.
LISTED_TEXTS, BLOCK_TEXTS = 20, 2000
#: Texts to be aligned are broadcast if they have no more words than this, of three bytes each.
BROADCAST_WORDS = 10_000_000
#: Counters of an outline.
BINS = 512


class WordHashes(dict):
    """Hashes of words, remembered while a task runs."""

    def __missing__(self, word: str) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) | 1
        return value


def flat_words(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts end to end, and each text's number of words."""
    found = [[hashes[w] for w in (t or "").lower().split()] for t in texts]
    sizes = np.array([len(f) for f in found], np.int64)
    return np.fromiter((h for f in found for h in f), np.uint64, int(sizes.sum())), sizes


def order_sketches(words: np.ndarray, sizes: np.ndarray, k: int, minima: int, sketches: int) -> np.ndarray:
    """One row of sketch hashes for each text; every text must have a word.

    A k-mer's hash covers ``k`` words, or all words of a shorter text, and its number among equal
    k-mers of the text. Missing minima of very short texts count as equal.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = ends[text] - np.arange(len(words))  # words from here to the end of the text
    mers = np.zeros(len(words), np.uint64)
    for i in range(k):
        mers = mers * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, padded[i:i + len(words)], np.uint64(0))
        mers ^= mers >> np.uint64(29)
    keep = (left >= k) | (np.arange(len(words)) == starts[text])
    mers, text = mers[keep], text[keep]
    counts = np.bincount(text, minlength=len(sizes))
    starts = np.cumsum(counts) - counts

    own = mers ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own, kind="stable")
    first = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    at = np.arange(len(own))
    repeat = np.empty(len(own), np.int64)
    repeat[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    labelled = (mers + repeat.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)) * np.uint64(0xE7037ED1A0B428DB)
    labelled ^= labelled >> np.uint64(32)

    low = np.uint64((1 << POSITION_BITS) - 1)
    position = np.minimum((at - starts[text]).astype(np.uint64), low)
    seeds = np.random.default_rng(7).integers(1, 2**63, sketches, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sizes), sketches), np.uint64)
    for j, seed in enumerate(seeds):
        values = (labelled * seed) & ~low | position
        places = np.empty((minima, len(sizes)), np.int64)
        for m in range(minima):
            least = np.minimum.reduceat(values, starts)
            places[m] = np.where(least == TOP, -1, starts + (least & low).astype(np.int64))
            values[places[m][places[m] >= 0]] = TOP
        places.sort(axis=0)
        out[:, j] = seed
        for row in places:
            out[:, j] = (out[:, j] ^ np.where(row < 0, np.uint64(0), labelled[row])) * np.uint64(0x9E3779B97F4A7C15)
            out[:, j] ^= out[:, j] >> np.uint64(31)
    return out


def word_codes(words: np.ndarray) -> np.ndarray:
    """Word hashes as one of 50,000 characters."""
    return (words >> np.uint64(20)) % np.uint64(50_000) + np.uint64(256)


def outlines(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, how many of its words fall to each of BINS counters.

    What two outlines have in common bounds from above how many words can stay in place between their texts. A counter
    holds 255 words at most; how many a text has beyond that follows from its size.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    bins = text * BINS + (word_codes(words) % np.uint64(BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=len(sizes) * BINS), 255).reshape(-1, BINS).astype(np.uint8)


def spelt(words: np.ndarray) -> str:
    """A single character for each word, so that string alignment aligns words."""
    return word_codes(words).astype("<u2").tobytes().decode("utf-16-le")


def sketch_texts(docs: DataFrame, doc_id: str, text: str, k: int, minima: int, sketches: int) -> DataFrame:
    """Of every text that has a word and an id: ``id, content`` (hash of the words in order), ``sketches``, ``outline`` and ``spelt``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                words, sizes = flat_words(rows.column(1).to_pylist(), hashes)
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                found = order_sketches(words, sizes[some], k, minima, sketches)
                ends = np.cumsum(sizes)
                own = [words[ends[i] - sizes[i]:ends[i]] for i in some]
                flat = pa.array(found.view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(some)), pa.array([xxhash.xxh3_128_digest(w.tobytes()) for w in own], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, sketches), pa.int32()), flat),
                    pa.array([o.tobytes() for o in outlines(words, sizes[some])], pa.binary()), pa.array(map(spelt, own), pa.string()),
                ], ["id", "content", "sketches", "outline", "spelt"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.where(F.col(doc_id).isNotNull()).select(doc_id, text).mapInArrow(
        run, f"id {kind}, content binary, sketches array<long>, outline binary, spelt string")


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``most`` edits of single characters turn one text into the other.

    Aligns within a band of ``most`` places to either side of the diagonal. Whole columns of the band are whole numbers whose bits
    say where the distance rises or falls from one row to the next (Hyyrö 2003), so a column takes a few operations.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most or len(a) <= most:
        return len(a) <= most
    # Every character without a partner takes an edit. Most unlike texts are told apart by that count.
    if len(a) - (Counter(a) & Counter(b)).total() > most:
        return False
    width = 2 * most + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    rises, falls, distance = full ^ ((1 << (width - most - 1)) - 1), 0, most
    start, corner = most + 1 - width, len(a) - most
    side = top >> 1
    for i, char in enumerate(b):
        match = places.get(char, 0)
        match = (match >> start if start >= 0 else match << -start) & full
        start += 1
        diagonal = (((match & rises) + rises) ^ rises | match | falls) & full
        right_rises, right_falls = falls | full ^ (diagonal | rises), diagonal & rises
        if i < corner:
            # Down the band's lower edge, the distance never falls again by more than the rest of b is long.
            distance += not diagonal & top
            if distance > most + len(b) - corner:
                return False
        else:
            distance += bool(right_rises & side) - bool(right_falls & side)
            side >>= 1
        rises = right_falls | full ^ (diagonal >> 1 | right_rises)
        falls = diagonal >> 1 & right_rises
    return distance <= most


def aligned(a: str, b: str, most: str) -> Column:
    """Whether the texts of two columns are within ``most`` edits of each other."""
    @F.arrow_udf("boolean")
    def align(a: pa.Array, b: pa.Array, most: pa.Array) -> pa.Array:
        return pa.array([within_edits(x.as_py(), y.as_py(), n.as_py()) for x, y, n in zip(a, b, most)], pa.bool_())
    return align(a, b, most)


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose texts align with at most ``1 - similarity`` edits for each word of the longer.

    ``texts`` has ``id`` and ``spelt``.
    """
    # Each side is reduced to its few texts before the two meet.
    ends = stored(pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct(), "compared-ids")
    # Dealt anew: pairs are small, but each is much work.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks, "a", "b")
    wanted = stored(texts.select("id", "spelt").join(small_side(ends), "id", "left_semi").groupBy("id").agg(F.min("spelt").alias("w")), "aligned-texts")
    if (wanted.agg(F.sum(F.length("w"))).first()[0] or 0) <= BROADCAST_WORDS:
        wanted = F.broadcast(wanted)
    both = (pairs.join(wanted.select(F.col("id").alias("a"), F.col("w").alias("wa")), "a")
            .join(wanted.select(F.col("id").alias("b"), F.col("w").alias("wb")), "b")
            .withColumn("most", F.floor(F.greatest(F.length("wa"), F.length("wb")) * (1 - similarity) + 1e-9).cast("int")))
    return both.where("abs(length(wa) - length(wb)) <= most").where(aligned("wa", "wb", "most")).select("a", "b")


def plausible_pairs(texts: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of an ``outside`` text and another one whose sizes and outlines allow the similarity.

    Pairs of one component are left out, and of the pairs of two outside texts, one order. A pair that shares several
    sketches belongs to the first of them.
    """
    own = np.array(texts["sketches"].to_pylist(), np.int64)
    sketch = texts["sketch"][0].as_py()
    outside, size, component, node, inner = (texts[c].to_numpy() for c in ("outside", "size", "component", "node", "inner"))
    outline = np.frombuffer(b"".join(texts["outline"].to_pylist()), np.uint8).reshape(-1, BINS)
    beyond = size - outline.sum(axis=1, dtype=np.int64)
    others = np.flatnonzero(~outside)
    others = others[np.argsort(size[others], kind="stable")]
    sizes, shapes = size[others], outline[others]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for x in np.flatnonzero(outside):
        low, high = np.searchsorted(sizes, [size[x] * similarity - 1e-6, size[x] / similarity + 1e-6])
        near = others[low:high]
        shared = np.minimum(shapes[low:high], outline[x]).sum(axis=1, dtype=np.int64) + np.minimum(beyond[near], beyond[x])
        fits = ((shared >= similarity * np.maximum(sizes[low:high], size[x]) - 1e-6) & (component[near] != component[x])
                & (inner[near] | (node[near] > node[x])))
        near = near[fits]
        first = (own[near] == own[x]).argmax(axis=1)
        right.append(near[own[near, first] == sketch])
        left.append(np.full(len(right[-1]), x))
    return np.concatenate(left), np.concatenate(right)


def pairs_between_groups(members: DataFrame, groups: DataFrame, outlined: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of texts that agree on a sketch, are in different groups and can be similar.

    ``members`` has ``sketch, node``, ``groups`` has ``node, component``; a text without a group is one by itself. ``outlined`` has
    ``node, size, outline, sketches``. One end of each such pair is outside the sketch's largest group, so only the texts outside meet all
    others. A passage that many unlike texts share brings them all together: such sketches are compared in
    blocks, and a pair becomes a row only if sizes and outlines allow the similarity. That excludes no similar pair.
    """
    grouped = members.join(groups, "node", "left").select("sketch", "node", F.coalesce("component", "node").alias("component"))
    sizes = grouped.groupBy("sketch", "component").agg(F.count("node").alias("n"))
    mixed = (sizes.groupBy("sketch").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"), F.count("n").alias("groups"))
             .where("groups > 1")
             .select("sketch", "n", F.col("most.component").alias("largest"), F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks"),
                     F.ceil((F.col("n") - F.col("most.n")) / BLOCK_TEXTS).alias("outer_blocks")))
    rows = stored(grouped.join(mixed, "sketch").withColumn("inner", F.col("component") == F.col("largest")), "mixed-sketches")

    few = rows.where(F.col("n") <= LISTED_TEXTS)
    outer = few.where("NOT inner").select("sketch", F.col("node").alias("x"), F.col("component").alias("cx"))
    other = few.select("sketch", F.col("node").alias("y"), F.col("component").alias("cy"), "inner")
    listed = outer.join(other, "sketch").where("cx != cy AND (inner OR x < y)").select("x", "y")

    many = rows.where(F.col("n") > LISTED_TEXTS)
    wanted = stored(many.select("node").distinct(), "outlined-ids")
    many = many.join(outlined.join(small_side(wanted), "node", "left_semi").dropDuplicates(["node"]), "node")

    def numbers(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    columns = ["sketch", "node", "component", "inner", "size", "outline", "sketches"]
    tiles = (many.where("NOT inner").select(*columns, F.lit(True).alias("outside"), block("outer_blocks").alias("i"), numbers("blocks").alias("j"))
             .unionByName(many.select(*columns, F.lit(False).alias("outside"), numbers("outer_blocks").alias("i"), block("blocks").alias("j"))))

    def compare(texts: pa.Table) -> pa.Table:
        left, right = plausible_pairs(texts, similarity)
        return pa.table({"x": texts["node"].take(pa.array(left)), "y": texts["node"].take(pa.array(right))})

    kind = members.schema["node"].dataType.simpleString()
    compared = tiles.groupBy("sketch", "i", "j").applyInArrow(compare, f"x {kind}, y {kind}")
    return listed.unionByName(compared).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_copy_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8,
                      k: int = 5, minima: int = 2, sketches: int = 64, rounds: int = 2) -> DataFrame:
    """``doc_id, class_id, n_links, kept``: each text with the smallest id of its group of near copies.

    Texts are compared as lower-case words. Equal texts form a group at once and enter the search
    as one text. Two different texts are linked when their word alignment is at least
    ``similarity``; groups are what links connect. ``n_links`` counts the links found of the text's
    own wording. Null and empty texts, and texts without an id, are in no group with others: their
    class is their own id. Rows that share an id count as one. An empty table gives no rows.

    Two texts of 200 words, of which every fifth to sixth was replaced at random (similarity 0.81), agree on one of the 64
    sketches nine times in ten, and nearly always at 0.85 or more.

    Of the texts that agree on a sketch, all are compared with the smallest, and those
    that fail are compared with the smallest of the rest, for ``rounds`` rounds in all. This joins most copies at little cost. Then
    all texts that agree on a sketch and are still in different groups are compared, so no link
    that would join two groups is missed; texts of one group are not listed as pairs.
    """
    seen = stored(sketch_texts(docs, doc_id, text, k, minima, sketches), "sketches")
    heads = stored(seen.groupBy("content").agg(F.min("id").alias("head"), F.min("sketches").alias("sketches")), "contents")
    agreed = heads.select(F.col("head").alias("b"), F.explode("sketches").alias("sketch"))
    # Shuffled once, for the groups and for the join with them: without nulls, both read the same rows.
    agreed = agreed.where("b IS NOT NULL AND sketch IS NOT NULL").repartition("sketch")
    least = agreed.groupBy("sketch").agg(F.min("b").alias("a"), F.count("b").alias("n")).where("n > 1").drop("n")
    agreed = stored(agreed.join(least, "sketch").where("a != b"), "agreed")
    members = agreed.select("sketch", F.col("b").alias("node")).unionByName(agreed.select("sketch", F.col("a").alias("node")).distinct())
    compared = agreed.select("a", "b")
    links = stored(verified(agreed.select("a", "b").distinct(), seen, similarity), "verified")
    for _ in range(rounds - 1):
        left = agreed.join(links, ["a", "b"], "left_anti").drop("a")
        least = left.groupBy("sketch").agg(F.min("b").alias("a"), F.count("b").alias("n")).where("n > 1").drop("n")
        agreed = stored(left.join(least, "sketch").where("a != b"), "agreed")
        if agreed.isEmpty():
            break
        compared = compared.unionByName(agreed.select("a", "b"))
        more = verified(agreed.select("a", "b").distinct(), seen, similarity)
        links = stored(links.unionByName(more).distinct(), "verified")
    groups = stored(connected_components(links), "groups")
    outlined = seen.select(F.col("id").alias("node"), F.length("spelt").alias("size"), "outline", "sketches")
    rest = stored(pairs_between_groups(members, groups, outlined, similarity).join(compared, ["a", "b"], "left_anti"), "rest")
    more = stored(verified(rest, seen, similarity), "verified")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more))
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("node").alias("n_links"))
    classes = (heads.select("content", "head")
               .join(groups.join(degree, "node"), F.col("head") == F.col("node"), "left")
               .select("content", F.coalesce("component", "head").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    known = (seen.select("id", "content").join(classes, "content")
             .groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")))
    ids = docs.select(doc_id).distinct()
    return ids.join(known, ids[doc_id] == known["id"], "left").select(
        doc_id, F.coalesce("class_id", doc_id).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("class_id") == F.col(doc_id), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without those that are near copies of a kept one; repeated rows are kept once.

    Where rows with different texts share an id, each text is judged by itself. Rows without an id are all kept.
    """
    repeated = stored(docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).count().where("count > 1").select(doc_id), "repeated-ids")
    if repeated.isEmpty():
        copies = near_copy_classes(docs, doc_id, text, **options).where(F.col("class_id") != F.col(doc_id)).select(doc_id)
        return docs.join(small_side(stored(copies, "copies")), doc_id, "left_anti").select(*docs.columns)
    rows = docs.withColumn("_row", F.concat_ws(":", F.col(doc_id).cast("string"), F.xxhash64(text)))
    rows = rows.withColumn("_row", F.when(F.col(doc_id).isNotNull(), F.col("_row")))
    copies = near_copy_classes(rows, "_row", text, **options).where("class_id != _row").select("_row")
    rest = rows.join(small_side(stored(copies, "copies")), "_row", "left_anti")
    once = rest.where("_row IS NOT NULL").dropDuplicates(["_row"])
    return once.unionByName(rest.where("_row IS NULL")).select(*docs.columns)
