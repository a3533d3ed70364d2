"""Text quality by the perplexity of a Kneser-Ney model trained on trusted text.

The model is an interpolated modified Kneser-Ney 5-gram over characters as they are, in any script. Every language with
trusted text has its own model and its own limit, a quantile of the perplexity of trusted texts that the
model hasn't seen.

All grams are counted over the whole corpus, each task adding up its own first, and their probabilities come from joins
of these counts. The most frequent grams are then known to every task; occurrences of the others are joined with the gram table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.common import small_side, stored

ORDER = 5
#: Stands for all languages together: for texts of none, or of one without trusted text.
ANY = "*"
#: So many of the most frequent grams are known to every task, in a table of 2**SLOT_BITS places and a list of those that find theirs taken.
FREQUENT_GRAMS, SLOT_BITS = 1 << 19, 20
#: Texts are handled in groups of about so many characters.
GROUP_CHARS = 3 << 19
FACTORS = np.random.default_rng(5).integers(1, 2**63, ORDER + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(chars: np.ndarray, starts: np.ndarray, models: np.ndarray) -> np.ndarray:
    """The hash of each gram, from the characters at its start and after, and the number of its model."""
    wide = chars.astype(np.uint64)
    total = np.zeros(max(0, len(wide) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        total += wide[i:i + len(total)] * FACTORS[i]
    return total[starts] + models.astype(np.uint64) * FACTORS[ORDER]


def grams(texts: Sequence[str | None], models: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The grams that end at each character of the texts, with spaces before the first.

    Returns the characters of all texts end to end, where each gram starts among them, its text and its hash.
    """
    sizes = np.array([len(t or "") for t in texts], np.int64)
    data = "".join(" " * (ORDER - 1) + (t or "") for t in texts).encode("utf-32-le", "replace")
    chars = np.maximum(np.frombuffer(data, np.uint32), 1)  # numpy's strings can't end in a zero
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) + text * (ORDER - 1)
    return chars, starts, text, gram_hashes(chars, starts, models[text])


def spelt(chars: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The grams that start at some places, as strings."""
    found = np.ascontiguousarray(chars[starts[:, None] + np.arange(ORDER)]).view(f"<U{ORDER}")
    return pa.array(found.reshape(-1).tolist(), pa.string())


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in groups of about GROUP_CHARS characters; the first column has the texts."""
    for batch in batches:
        groups = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(0)), 0).to_numpy(), dtype=np.int64) // GROUP_CHARS
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(batch)]
        for begin, end in zip(edges, edges[1:]):
            if begin < end:
                yield batch.slice(begin, end - begin)


def count_grams(texts: DataFrame) -> DataFrame:
    """``model, gram, n, uses``: each gram's occurrences in a model's training texts, and in all texts that the model scores.

    ``texts`` has ``text, model, trained``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            # Each model has two kinds of texts, counted apart.
            models = group.column(1).cast(pa.int64()).to_numpy()
            trained = group.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            chars, starts, text, hashes = grams(group.column(0).to_pylist(), models * 2 + trained)
            _, first, n = np.unique(hashes, return_index=True, return_counts=True)
            owner = text[first]
            yield pa.RecordBatch.from_arrays([pa.array(models[owner], pa.int32()), spelt(chars, starts[first]), pa.array(n * trained[owner]), pa.array(n)],
                                             ["model", "gram", "n", "uses"])

    return (texts.select("text", "model", "trained").mapInArrow(run, "model int, gram string, n long, uses long")
            .groupBy("model", "gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def discounted(level: DataFrame) -> DataFrame:
    """Adds ``cut``: what modified Kneser-Ney takes from each count ``n``, by how many grams of the model occur once to four times."""
    n1, n2, n3, n4 = [F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4)]
    y = n1 / (n1 + 2 * n2)
    cuts = level.groupBy("model").agg(*[F.least(F.lit(float(k)), F.greatest(F.lit(0.1), k - (k + 1) * y * more / some)).alias(f"cut{k}")
                                        for k, some, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])
    cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
    return level.join(F.broadcast(cuts), "model").withColumn("cut", cut).drop("cut1", "cut2", "cut3")  # one row for each model


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Adds ``p``, the probability of each gram's last character given those before it.

    ``counts`` has ``model, gram, n``, with ``n`` 0 for grams that only occur in other texts. Below the highest order, a gram counts as
    often as there are different characters before it. A model's alphabet is all characters of its grams.
    """
    levels = [counts]
    for _ in range(order - 1):
        shorter = levels[-1].groupBy("model", F.substring("gram", 2, order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(stored(shorter, "continuations"))
    lower = levels[-1].groupBy("model").agg((1 / F.count("gram")).alias("lower")).withColumn("shorter", F.lit(""))
    for k, level in enumerate(reversed(levels), 1):
        rows = discounted(level).withColumn("context", F.substring("gram", 1, k - 1)).withColumn("shorter", F.substring("gram", 2, k))
        contexts = rows.groupBy("model", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"))
        # What the discounts take from the seen characters goes to the lower order; an unseen context is all lower order.
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("rest") * F.col("lower")) / F.col("total")).otherwise(F.col("lower"))
        found = rows.join(contexts, ["model", "context"]).join(lower, ["model", "shorter"]).select(*level.columns, p.alias("p"))
        if k < order:
            lower = stored(found.select("model", F.col("gram").alias("shorter"), F.col("p").alias("lower")), "lower-order")
    return found


class FrequentGrams:
    """Log-probabilities by hash. A hash's first bits name its place in a table; those whose place is taken are in a sorted list."""

    def __init__(self, hashes: np.ndarray, logs: np.ndarray):
        self.keys, self.logs = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.float32)
        places = self.places(hashes)
        self.keys[places], self.logs[places] = hashes, logs
        left = np.flatnonzero(self.keys[places] != hashes)
        left = left[np.argsort(hashes[left])]
        # The last key is larger than any hash looked up, or equal to it and then unknown.
        self.more_keys, self.more_logs = np.append(hashes[left], np.uint64(2**64 - 1)), np.append(logs[left], np.nan).astype(np.float32)

    @staticmethod
    def places(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The log-probabilities of some grams; those that aren't known have none (NaN)."""
        places = self.places(hashes)
        found = self.logs[places]
        others = np.flatnonzero(self.keys[places] != hashes)
        at = np.searchsorted(self.more_keys, hashes[others])
        found[others] = np.where(self.more_keys[at] == hashes[others], self.more_logs[at], np.nan)
        return found


def frequent_grams(known: DataFrame) -> FrequentGrams:
    types = known.count()
    least = 0
    if types > FREQUENT_GRAMS:
        least = known.agg(F.percentile_approx("uses", 1 - FREQUENT_GRAMS / types, 10_000)).first()[0]
    found = known.where(F.col("uses") > least).select("model", "gram", "log_p").toArrow()
    chars = np.frombuffer("".join(found["gram"].to_pylist()).encode("utf-32-le"), np.uint32)
    hashes = gram_hashes(chars, np.arange(len(found)) * ORDER, found["model"].to_numpy())
    return FrequentGrams(hashes, found["log_p"].to_numpy())


def text_surprise(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``nats`` (the negative log-probability of the whole text) and ``symbols`` (its length).

    ``docs`` has ``text`` first, then the number of its ``model``; ``known`` has ``model, gram, log_p, uses`` for all their grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_grams(known))
    others = docs.columns[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for group in text_groups(batches):
            chars, starts, text, hashes = grams(group.column(0).to_pylist(), group.column(1).cast(pa.int64()).to_numpy())
            logs = shared.value.find(hashes)
            rare = np.flatnonzero(np.isnan(logs))
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=len(group)))])
            yield pa.RecordBatch.from_arrays(
                [*group.columns[1:], pa.array(number + np.arange(len(group))), pa.array(np.bincount(text, np.nan_to_num(logs), len(group))),
                 pa.array(np.bincount(text, minlength=len(group))), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelt(chars, starts[rare]))],
                [*others, "key", "common", "symbols", "rare"])
            number += len(group)

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    parts = stored(docs.mapInArrow(run, schema + ", key long, common double, symbols long, rare array<string>"), "surprise-parts")
    rare = (parts.select("key", "model", F.explode("rare").alias("gram")).join(known.select("model", "gram", "log_p"), ["model", "gram"])
            .groupBy("key").agg(F.sum("log_p").alias("rare_log")))
    return parts.join(rare, "key", "left").select(*others, (-F.col("common") - F.coalesce("rare_log", F.lit(0.0))).alias("nats"), "symbols")


def model_numbers(rows: DataFrame) -> tuple[Column, int, bool]:
    """Each text's model as a number, how many languages have one, and whether a text needs that of all together (number 0).

    ``rows`` has ``text, language, trained``. The number of languages is taken to be small (thousands at most).
    """
    found = rows.groupBy("language").agg(F.count_if(F.col("trained") & (F.length("text") > 0))).collect()
    learnt = sorted(r[0] for r in found if r[0] is not None and r[1])
    numbers = F.create_map(*[F.lit(x) for i, k in enumerate(learnt, 1) for x in (k, i)]) if learnt else None
    number = F.coalesce(numbers[F.col("language")], F.lit(0)) if learnt else F.lit(0)
    return number, sum(bool(r[1]) for r in found), len(learnt) < len(found)


def classify_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                     quantile: float = 0.995, prior_symbols: int = 50) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for each document.

    ``trusted`` has the ids of documents known to be good, in a column named as ``doc_id``. Four fifths of them train the
    model; the rest set each language's threshold, at ``quantile`` of their perplexity. So that a
    few odd characters don't decide over a short text, every text's perplexity counts
    ``prior_symbols`` symbols of its language's usual surprise as well. A language without trusted
    text, and a null one, has the model and threshold of all languages together. A null or empty text has
    no perplexity and isn't kept. Without any trusted text, every text that isn't empty is kept.
    """
    docs = docs.select(F.col(doc_id), F.col(text), F.col(lang))
    ids = stored(trusted.select(F.col(doc_id)).where(F.col(doc_id).isNotNull()).distinct(), "trusted")
    tests = F.pmod(F.xxhash64(doc_id, F.lit("threshold")), F.lit(5)) == 0
    training = small_side(ids.where(~tests)).withColumn("trained", F.lit(True))
    rows = docs.join(training, doc_id, "left").select(F.col(text).alias("text"), F.col(lang).cast("string").alias("language"),
                                                      F.coalesce("trained", F.lit(False)).alias("trained"))
    model, learnt, any_needed = model_numbers(rows)
    if not learnt:
        return docs.select(doc_id, lang, F.lit(None).cast("double").alias("perplexity"),
                           F.lit(None).cast("double").alias("threshold"), (F.coalesce(F.length(text), F.lit(0)) > 0).alias("kept"))
    counts = stored(count_grams(rows.withColumn("model", model)), "gram-counts")
    if any_needed:
        of_any = counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("model") == 0, F.col("uses")).otherwise(0)).alias("uses"))
        counts = stored(counts.where("model != 0").unionByName(of_any.withColumn("model", F.lit(0))), "gram-counts")
    known = stored(kneser_ney(counts).where("uses > 0").select("model", "gram", "uses", F.log("p").alias("log_p")), "gram-scores")
    texts = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("language"), F.col(doc_id).alias("id"), F.col(lang).alias("lang"))
    scored = text_surprise(texts.select("text", model.alias("model"), "id", "lang"), known)
    scored = stored(scored.select(F.col("id").alias(doc_id), F.col("lang").alias(lang), "nats", "symbols"), "surprise")
    usual = scored.join(small_side(ids.where(tests)), doc_id, "left_semi").where("symbols > 0")
    usual = usual.select(F.explode(F.array(F.coalesce(F.col(lang).cast("string"), F.lit(ANY)), F.lit(ANY))).alias("l"), "nats", "symbols")
    means = usual.groupBy("l").agg((F.sum("nats") / F.sum("symbols")).alias("mean"))
    surprise = (F.col("nats") + prior_symbols * F.col("mean")) / (F.col("symbols") + prior_symbols)
    limits = stored(usual.join(means, "l").groupBy("l", "mean").agg(F.percentile_approx(surprise, quantile, 10_000).alias("limit")), "limits")
    of_any = limits.where(F.col("l") == ANY).select(F.col("mean").alias("any_mean"), F.col("limit").alias("any_limit"))
    return (scored.join(small_side(limits), F.col(lang).cast("string") == F.col("l"), "left")
            .join(F.broadcast(of_any), F.lit(True), "left")  # one row
            .withColumn("mean", F.coalesce("mean", "any_mean")).withColumn("limit", F.coalesce("limit", "any_limit"))
            .withColumn("surprise", F.when(F.col("symbols") > 0, surprise))
            .select(doc_id, lang, F.exp("surprise").alias("perplexity"), F.exp("limit").alias("threshold"),
                    F.coalesce(F.col("surprise") <= F.coalesce("limit", F.lit(float("inf"))), F.lit(False)).alias("kept")))
