"""Interleaving sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is dealt into blocks of about equal size. A source with weight ``w`` has its i-th
block (from 0) released at slot ``floor(i / w)`` and due by ``ceil((i + 1) / w)``; taking the
released block with the earliest deadline in every slot keeps each source within one block of
``w`` times the slots passed, at every point of the order. Weights are rounded to whole shares of a
period, so the schedule of one period, worked out once, gives the slot of any block.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_shares(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Weights as whole numbers of slots that add up to ``period``, at least one each."""
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    if len(weights) > period:
        raise ValueError("the period must have a slot for every source")
    total, free = sum(weights.values()), period - len(weights)
    exact = {s: w / total * free for s, w in weights.items()}
    shares = {s: 1 + int(x) for s, x in exact.items()}
    rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for s in rest[:period - sum(shares.values())]:
        shares[s] += 1
    return shares


def period_schedule(shares: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's blocks in one period, earliest deadline first."""
    period = sum(shares.values())
    waiting = [(0, ceil(period / n), str(s), s, 0) for s, n in shares.items()]
    heapq.heapify(waiting)
    ready: list[tuple] = []
    slots: dict[str | None, list[int]] = {s: [] for s in shares}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, due, name, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, (due, name, s, i))
        _, name, s, i = heapq.heappop(ready)
        slots[s].append(slot)
        i, n = i + 1, shares[s]
        if i < n:
            heapq.heappush(waiting, (i * period // n, -(-(i + 1) * period // n), name, s, i))
    return slots


def natural_weights(counts: Mapping[str | None, int], exponent: float) -> dict[str | None, float]:
    """Each source's share of the rows raised to ``exponent``: below 1, small sources gain."""
    total = sum(counts.values())
    return {s: (n / total) ** exponent for s, n in counts.items() if n}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, source: str = "source",
                exponent: float = 0.9, block_rows: int = 64, period: int = 10_000) -> DataFrame:
    """Rows in training order, with sources interleaved to their target weights.

    Adds ``mix_slot`` (the position of the row's block in the order) and ``mix_pass`` (0 for a
    row's first appearance) and sorts by them; columns of those names are replaced. The order
    is long enough for every source to be read whole at least once; a source that its weight
    asks for more often is read again from its start, so the weights hold from the first slot
    to the last and no row is left out. ``weights`` maps each source to its target; without
    it, the targets are the sources' own shares raised to ``exponent``. A source without a
    given weight is an error, as it would be left out. A null source counts as a source. An
    empty table gives an empty result.

    A row's block follows from a hash of the whole row, so blocks hold ``block_rows`` rows on
    average and no source, however large, is ranked or gathered. Only one count per source
    reaches the driver; the sources must fit in one ``period``.
    """
    docs = docs.drop("mix_slot", "mix_pass")
    counts = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}
    if not counts:
        return docs.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_pass": F.lit(0).cast("long")})
    if weights is not None and (missing := set(counts) - set(weights)):
        raise ValueError(f"no weight for sources {sorted(map(str, missing))}")
    targets = natural_weights(counts, exponent) if weights is None else {s: weights[s] for s in counts}
    blocks = {s: max(1, round(n / block_rows)) for s, n in counts.items()}
    # A source whose blocks are small, as it has few rows, needs more of them for the same weight.
    shares = whole_shares({s: w * blocks[s] / counts[s] for s, w in targets.items()}, period)
    slots = period_schedule(shares)
    end = max(blocks[s] // shares[s] * period + (slots[s][blocks[s] % shares[s] - 1] + 1 if blocks[s] % shares[s] else 0)
              for s in counts)
    plan = docs.sparkSession.createDataFrame(
        [(s, blocks[s], shares[s], slots[s]) for s in counts],
        f"_source {docs.schema[source].dataType.simpleString()}, _blocks long, _share long, _slots array<int>")
    unit = F.xxhash64(*[c for c, t in docs.dtypes if "map<" not in t and "variant" not in t]) / F.lit(2.0**64) + 0.5
    block = F.least(F.floor(unit * F.col("_blocks")), F.col("_blocks") - 1)
    last = F.floor(F.lit((end // period + 1) * 1.0) * F.col("_share") / F.col("_blocks")).cast("long")
    # The plan has one row per source and `period` numbers in all, so it fits a broadcast.
    placed = (docs.join(F.broadcast(plan), docs[source].eqNullSafe(plan["_source"]))
              .withColumn("_block", block)
              .withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .withColumn("_n", F.col("_block") + F.col("mix_pass") * F.col("_blocks"))
              .withColumn("mix_slot", F.floor(F.col("_n") / F.col("_share")) * period
                          + F.element_at("_slots", (F.col("_n") % F.col("_share") + 1).cast("int")))
              .where(F.col("mix_slot") < end))
    return placed.select(*[docs[c] for c in docs.columns], "mix_slot", "mix_pass").orderBy("mix_slot", unit)
