"""Mixing sources to target weights, by Pfair scheduling of blocks.

Each source is dealt into blocks of ``BLOCK`` documents, and the stream into
slots of one block.  A source's exact share of the first t slots grows with its
weight until it runs out; from then on the others share its part.  Its k-th block
may come no earlier than the slot in which this share passes k-1 and no later
than the one in which it reaches k.  Taking, in every slot, the released block
with the earliest deadline keeps each source within one block of its exact share
at all times, however long the stream is.

Weights are brought to whole numbers, as small as they can be.  A round is the
stretch in which each source gives so many blocks.  At its end every source has
exactly its share, so rounds are scheduled apart, and those with the same sources
alike: one is computed for each stretch between sources running out.  Sources
without a given weight have ``OTHER_WEIGHT`` each and are scheduled together, by
how many of them have how many blocks.  These counts are few (their square is at
most twice the number of blocks), so the number of sources has no limit.  Weights
with many digits make long rounds, which take long to schedule.

Documents of one source are ordered by a hash of their id.  They are numbered in
small groups by that hash, so a source that holds most rows is still many tasks.
Every document is placed exactly once; where a source's last block is not full,
``position`` has a gap.

A null source is a source of its own.  Repeated rows are placed each; an empty
table gives an empty result.  Weights must be positive.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.columns import name, replace_columns
from starling.operators.keys import number_rows
from starling.session import scratch_root

BLOCK = 16
OTHER_WEIGHT = 1.0
GROUP = 5_000
#: Stands for all sources without a given weight.
OTHERS = -1
STRETCH_BITS = 6

_SCHEDULE = pa.schema([(c, pa.int64()) for c in (
    "__stretch", "__of_member", "__turn", "__low", "__high", "__slot", "__from", "__to", "__length")])


def whole_weights(weights: Sequence[float]) -> list[int]:
    """The smallest whole numbers in the same proportions."""
    exact = [Fraction(str(w)) for w in weights]
    if any(w <= 0 for w in exact):
        raise ValueError("weights must be positive")
    scale = math.lcm(*[w.denominator for w in exact])
    whole = [int(w * scale) for w in exact]
    common = math.gcd(*whole)
    return [w // common for w in whole]


def _earliest_deadline_first(jobs: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of slots (member, turn, low, high, slot) for jobs (release, deadline,
    member, turn, number of blocks): blocks low to high of that turn from slot on."""
    jobs = sorted(jobs, reverse=True)
    now, waiting, runs = jobs[-1][0], [], []
    while jobs or waiting:
        while jobs and jobs[-1][0] <= now:
            _, due, member, turn, n = jobs.pop()
            heapq.heappush(waiting, (due, member, turn, 0, n))
        due, member, turn, low, n = heapq.heappop(waiting)
        high = min(n, low + jobs[-1][0] - now) if jobs else n
        runs.append((member, turn, low, high, now))
        now += high - low
        if high < n:
            heapq.heappush(waiting, (due, member, turn, high, n))
    return runs


def rounds(listed: Sequence[tuple[int, int]], others: Mapping[int, int], other_turns: int) -> list[dict]:
    """The schedule of one round for each stretch of equal rounds.

    ``listed`` has the blocks and the turns in a round of each source with a
    weight, ``others`` the number of other sources for each number of blocks."""
    sizes = sorted(others)
    gone = list(accumulate((others[n] for n in sizes), initial=0))
    blocks_gone = list(accumulate((n * others[n] for n in sizes), initial=0))

    def slots_until(at: Fraction) -> Fraction:
        """Slots of the stream until round ``at``, which may be a part of one."""
        i = bisect_right(sizes, at * other_turns)
        return (sum(min(n, at * turns) for n, turns in listed)
                + blocks_gone[i] + (gone[-1] - gone[i]) * at * other_turns)

    def job(block: int, turns: int, start: int, member: int, n: int) -> tuple[int, int, int, int, int]:
        return (math.floor(slots_until(Fraction(block, turns))), math.ceil(slots_until(Fraction(block + 1, turns))),
                member, block - start * turns, n)

    ends = [(n, turns) for n, turns in listed] + [(n, other_turns) for n in sizes]
    found = []
    for start, end in pairwise(sorted({0} | {n // t for n, t in ends} | {-(-n // t) for n, t in ends})):
        jobs = [job(k, turns, start, member, 1) for member, (n, turns) in enumerate(listed)
                for k in range(start * turns, min(n, (start + 1) * turns))]
        for k in range(start * other_turns, min(max(sizes, default=0), (start + 1) * other_turns)):
            jobs.append(job(k, other_turns, start, OTHERS, gone[-1] - gone[bisect_right(sizes, k)]))
        length = int(slots_until(Fraction(start + 1)) - slots_until(Fraction(start)))
        found.append({"from": start, "to": end, "length": length, "runs": _earliest_deadline_first(jobs)})
    return found


def _stretches(start: int, end: int) -> list[int]:
    """Keys of the rounds from start to end: one for each early round, later ones
    share a key with more and more neighbours.  As ``_stretch``."""
    keys = []
    while start < end:
        level = max(0, start.bit_length() - STRETCH_BITS)
        keys.append((level << STRETCH_BITS) + (start >> level))
        start = ((start >> level) + 1) << level
    return keys


def _stretch(at: Column) -> Column:
    level = F.greatest(F.lit(0), F.length(F.bin(at)) - STRETCH_BITS)
    return level * (1 << STRETCH_BITS) + F.floor(at / F.pow(F.lit(2.0), level))


def _schedule(docs: DataFrame, plan: list[dict]) -> DataFrame:
    rows = [(key, *run, p["from"], p["to"], p["length"])
            for p in plan for key in _stretches(p["from"], p["to"]) for run in p["runs"]]
    return docs.sparkSession.createDataFrame(
        pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_SCHEDULE))


def mix(docs: DataFrame, weights: Mapping[str | None, float], id_column: str = "doc_id",
        source: str = "source") -> DataFrame:
    """Every row of ``docs`` with ``block`` (its number within the source) and
    ``position`` in the mixed stream; reading in order of position keeps the
    weights."""
    spark = docs.sparkSession
    of = name(source).cast("string")
    n_groups = F.lit(1 + docs.count() // GROUP)
    order = F.xxhash64(name(id_column))
    grouped = docs.withColumns({"__order": order, "__group": F.pmod(F.shiftright(order, 20), n_groups)})
    path = scratch_root(spark, "sources")
    grouped.groupBy(of.alias("of"), F.col("__group").alias("g")).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    sizes = spark.read.parquet(path)

    given = spark.createDataFrame(pa.table({"given": pa.array(list(weights), pa.string()),
                                            "place": pa.array(range(len(weights)), pa.int64())}))
    sources = (sizes.groupBy("of").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
               .join(F.broadcast(given), F.col("of").eqNullSafe(F.col("given")), "left"))
    listed = sources.where("place is not null").orderBy("place").collect()
    others = {r["blocks"]: r["n"] for r in sources.where("place is null").groupBy("blocks")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not listed and not others:
        return replace_columns(docs, {"block": F.lit(0).cast("bigint"), "position": F.lit(0).cast("bigint")})
    turns = whole_weights([weights[r["of"]] for r in listed] + [OTHER_WEIGHT] * bool(others))
    other_turns = turns.pop() if others else 1
    plan = rounds([(r["blocks"], t) for r, t in zip(listed, turns)], others, other_turns)

    # The other sources by falling size: those that still have a k-th block are the first ones.
    ranked = number_rows(sources.where("place is null").select((-F.col("blocks")).alias("size"), "of"),
                         ["size", "of"], "rank")
    members = ranked.select("of", F.lit(OTHERS).cast("bigint").alias("__member"), (F.col("rank") - 1).alias("__rank"),
                            F.lit(other_turns).cast("bigint").alias("__turns"))
    if listed:
        members = members.union(spark.createDataFrame(pa.table({
            "of": pa.array([r["of"] for r in listed], pa.string()), "__member": pa.array(range(len(listed)), pa.int64()),
            "__rank": pa.array([0] * len(listed), pa.int64()), "__turns": pa.array(turns, pa.int64())})))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("g")) - F.col("n")
    offsets = (sizes.select(F.col("of").alias("__of"), F.col("g").alias("__g"), before.alias("__offset"))
               .join(members, F.col("__of").eqNullSafe(F.col("of"))).drop("of"))

    within = Window.partitionBy(of, "__group").orderBy("__order", name(id_column))
    numbered = (grouped.withColumn("__row", F.row_number().over(within) - 1)
                .join(offsets, of.eqNullSafe(F.col("__of")) & (F.col("__group") == F.col("__g")))
                .withColumn("__at", F.col("__offset") + F.col("__row"))
                .withColumn("__block", F.floor(F.col("__at") / BLOCK))
                .withColumn("__round", F.floor(F.col("__block") / F.col("__turns"))))
    placed = numbered.join(F.broadcast(_schedule(docs, plan)), (
        (_stretch(F.col("__round")) == F.col("__stretch")) & (F.col("__member") == F.col("__of_member"))
        & (F.pmod("__block", "__turns") == F.col("__turn"))
        & (F.col("__round") >= F.col("__from")) & (F.col("__round") < F.col("__to"))
        & (F.col("__rank") >= F.col("__low")) & (F.col("__rank") < F.col("__high"))))
    slot = (F.col("__slot") + F.col("__rank") - F.col("__low")
            + (F.col("__round") - F.col("__from")) * F.col("__length"))
    position = (slot * BLOCK + F.pmod(F.col("__at"), F.lit(BLOCK))).cast("bigint")
    return placed.select(*[name(c) for c in docs.columns if c.lower() not in ("block", "position")],
                         F.col("__block").cast("bigint").alias("block"), position.alias("position"))
