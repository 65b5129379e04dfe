"""Mix the documents of several sources to target weights.

Each source is cut into blocks of documents. Block i of a source of weight w is
released at slot i / w and due at slot (i + 1) / w; always running the released
block with the earliest deadline gives every slot one block and keeps each
source less than one block from its target at every point of the mix. The
schedule depends only on the number of blocks done so far. It is run once to
note these numbers at regular slots; tasks then run the stretches between them
again, at the same time, to find the slots of all blocks.

The mix is as long as it takes for every document to appear at least once;
sources that are smaller than their share start over.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.windows import numbered
from cairn.sources.tables import read_table

#: Documents in a block.
BLOCK = 8
#: Slots in a cycle. Weights are rounded to whole slots of it; it is far longer than any mix, so that this never adds up to a block.
CYCLE = 1 << 50
#: Slots that a task schedules at a time.
STRETCH = 1 << 16
#: Default weights are document counts to this power, which lifts small sources.
TEMPER = 0.7


def slot_shares(weights: Mapping[str | None, float], slots: int) -> dict[str | None, int]:
    """Whole slots per source that add up to ``slots``, at least one each, by largest remainder."""
    total = sum(weights.values())
    exact = {s: max(1.0, w / total * slots) for s, w in weights.items()}
    shares = {s: int(x) for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], str(s)))
    while (left := slots - sum(shares.values())) > 0:
        for s in order[:left]:
            shares[s] += 1
    while (over := sum(shares.values()) - slots) > 0:
        for s in sorted(shares, key=shares.get, reverse=True)[:over]:
            shares[s] -= 1 if shares[s] > 1 else 0
    return shares


def cycle(shares: Mapping[str | None, int], done: Mapping[str | None, int] | None = None) -> Iterator[tuple[str | None, int, int]]:
    """One cycle of the schedule: source, number of its block, slot. It goes on from the numbers of blocks that are ``done``."""
    slots = sum(shares.values())
    done = dict(done or dict.fromkeys(shares, 0))
    coming = [(done[s] * slots // shares[s], i, s) for i, s in enumerate(shares) if done[s] < shares[s]]
    heapq.heapify(coming)
    ready: list[tuple[int, int, str | None]] = []
    for slot in range(sum(done.values()), slots):
        while coming and coming[0][0] <= slot:
            _, i, s = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(done[s] + 1) * slots // shares[s]), i, s))
        _, i, s = heapq.heappop(ready)
        yield s, done[s], slot
        done[s] += 1
        if done[s] < shares[s]:
            heapq.heappush(coming, (done[s] * slots // shares[s], i, s))


def stretches(shares: Mapping[int, int], blocks: Mapping[int, int]) -> tuple[list[tuple[int, list[int]]], dict[int, int]]:
    """Length of each stretch of the mix with the blocks done before it, and the blocks of each source in the whole mix.

    The mix ends with the slot in which the last source completes its first epoch.
    """
    done, left, starts, slot = dict.fromkeys(shares, 0), len(shares), [], -1
    for s, run, slot in cycle(shares) if shares else ():
        if slot % STRETCH == 0:
            starts.append(list(done.values()))
        done[s] = run + 1
        left -= done[s] == blocks[s]
        if not left:
            break
    return [(min(STRETCH, slot + 1 - k * STRETCH), before) for k, before in enumerate(starts)], done


def mixing_schedule(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block: int = BLOCK) -> DataFrame:
    """Slots of every document in a mix of the sources to ``weights``.

    Returns ``position`` (unique, rising through the mix), ``slot`` (of the
    block), ``source``, ``doc_id`` and ``epoch`` (from 0, counts the times that
    the source has started over). Rows that share a ``doc_id`` are one
    document. Documents without a source are a source of their own. Sources
    missing in ``weights`` take part with the smallest weight given. An empty
    table gives an empty schedule.
    """
    spark = docs.sparkSession
    light = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    placed = numbered(light, [F.xxhash64("doc_id"), F.col("doc_id")], ["source"], name="number")
    counts = {r.source: r["count"] for r in placed.groupBy("source").count().collect()}
    given = dict(weights) if weights else {s: n**TEMPER for s, n in counts.items()}
    used = {s: given.get(s, min(given.values())) for s in sorted(counts, key=str)}
    names = list(used)
    shares = dict(enumerate(slot_shares(used, CYCLE).values())) if used else {}
    blocks = {i: -(-counts[s] // block) for i, s in enumerate(names)}
    starts, runs_of = stretches(shares, blocks)

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, done in zip(batch.column("length").to_pylist(), batch.column("done").to_pylist()):
                turns = [turn for turn, _ in zip(cycle(shares, dict(enumerate(done))), range(length))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*turns)], ["turn_of", "turn", "slot"])

    plan = spark.createDataFrame([(s, i, blocks[i], runs_of[i]) for i, s in enumerate(names)], "of string, which long, blocks long, runs long")
    turns = spark.createDataFrame(starts, "length long, done array<long>").mapInArrow(turns_of, "turn_of long, turn long, slot long")
    # The plan has a row per source.
    known = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
    first = F.floor((F.col("number") - 1) / block).cast("bigint")
    runs = known.withColumn("first", first).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("runs") - 1 - F.col("first")) / F.col("blocks"))))
    ).withColumn("run", F.col("first") + F.col("epoch") * F.col("blocks"))
    return runs.join(turns, (F.col("which") == F.col("turn_of")) & (F.col("run") == F.col("turn"))).select(
        (F.col("slot") * block + (F.col("number") - 1) % block).alias("position"), "slot", "source", "doc_id", "epoch"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of all documents, mixed so that small sources are lifted."""
    return mixing_schedule(read_table(spark, tables_dir, "documents"))


def mix_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs`` in the order of their mix, repeated as their source's weight asks for."""
    order = mixing_schedule(docs, weights).select("position", "doc_id")
    # As one column, so that no name of theirs can clash.
    mixed = docs.select(F.struct(*docs.columns).alias("row")).join(order, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, "position").sortWithinPartitions("position").select("row.*")
