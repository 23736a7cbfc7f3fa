"""Split rows into shards of nearly equal size, keeping groups of rows together.

Groups are put in a fixed order and the shards are contiguous runs of it. The
smallest shard capacity that suffices is found by binary search; a greedy pass
fills shard after shard to test a capacity. All the pass asks is where the last
group ends within a given total. The driver knows the totals of slots of some
ten thousand groups, which narrow the capacity down, and then loads the ends
inside the few slots that the answer still depends on.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import cache, reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.config import shared_dir, work_dir
from delayscope.llm.columns import free_name

BUCKET_ROWS = 20_000  # rows ordered together, and group ends loaded at a time


def _buckets(rows: int) -> int:
    return max(1, -(-rows // BUCKET_ROWS))


class GroupEnds:
    """Where groups end when laid end to end; ``slots`` has where each slot ends, from 0 on."""

    def __init__(self, slots: list[int], load: Callable[[int], list[int]]):
        self.slots, self.load = slots, cache(load)

    def at_least(self, limit: int) -> int:
        """A group end within the limit: that of the last whole slot."""
        return self.slots[bisect_right(self.slots, limit) - 1]

    def last(self, limit: int) -> int:
        """The last group end within the limit."""
        slot = bisect_right(self.slots, limit) - 1
        ends = self.load(slot) if slot < len(self.slots) - 1 else []
        at = bisect_right(ends, limit)
        return ends[at - 1] if at else self.slots[slot]


def fill(total: int, shards: int, capacity: int, last_end: Callable[[int], int]) -> list[int]:
    """Where shards end when each takes all groups it can hold; too short if that isn't enough."""
    cuts = [0]
    while len(cuts) <= shards and cuts[-1] < total:
        end = total if cuts[-1] + capacity >= total else last_end(cuts[-1] + capacity)
        if end <= cuts[-1]:
            break
        cuts.append(end)
    return cuts


def least_capacity(low: int, high: int, shards: int, total: int,
                   last_end: Callable[[int], int]) -> int:
    """Binary search for the smallest capacity with which the shards hold everything."""
    while low < high:
        middle = (low + high) // 2
        if fill(total, shards, middle, last_end)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return high


def minimax_cuts(known: GroupEnds, shards: int) -> list[int]:
    """The ends of contiguous shards whose largest is as small as possible, 0 first."""
    total = known.slots[-1]
    low = -(-total // shards)
    # Ends may be anywhere (then the answer is no lower) or at slots' ends only (no higher).
    enough = least_capacity(low, total, shards, total, known.at_least)
    least = least_capacity(low, enough, shards, total, known.last)
    return fill(total, shards, least, known.last)


def _running_ends(groups: DataFrame, slots: int) -> tuple[DataFrame, list[int]]:
    """Groups with ``slot`` and ``end``, the running total of ``size`` by ``place``; slots' ends."""
    bits = (slots - 1).bit_length()
    slot = F.shiftright("place", 64 - bits) + (1 << bits >> 1) if bits else F.lit(0)
    slotted = groups.withColumn("slot", slot.cast("int"))
    sums = dict(slotted.groupBy("slot").agg(F.sum("size")).collect())
    offsets = list(accumulate((sums.get(n, 0) for n in range(1 << bits)), initial=0))
    within = Window.partitionBy("slot").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return slotted.select("slot", "place", F.sum("size").over(within).alias("end")), offsets


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows, so that the largest shard is as small as possible.

    ``rows`` has ``row_id``, a positive ``size`` and a 64-bit ``place``: rows of
    equal place stay together, and places should be spread evenly, as hashes
    are. Slots count from 0 in every shard without gaps. A group larger than a
    fair share gets a shard of at least its size; an empty table stays empty.
    The rows are read several times and should be stored.
    """
    count = rows.count()
    groups = rows.groupBy("place").agg(F.sum("size").alias("size"))
    ends, offsets = _running_ends(groups, _buckets(count))
    ends.write.parquet(folder := work_dir(rows.sparkSession, "shards"))
    ends = rows.sparkSession.read.parquet(folder)

    def load(slot: int) -> list[int]:
        return sorted(offsets[slot] + r["end"] for r in ends.where(F.col("slot") == slot).collect())

    cuts = minimax_cuts(GroupEnds(offsets, load), shards)[1:-1] if count else []
    last = []
    for cut in cuts:
        slot = bisect_left(offsets, cut) - 1
        last.append(ends.where((F.col("slot") == slot) & (F.col("end") == cut - offsets[slot]))
                    .first()["place"])
    shard = reduce(lambda a, b: a + b, [(F.col("place") > p).cast("int") for p in last], F.lit(0))
    part = free_name(rows.columns, "part")
    placed = rows.withColumn("shard", shard).withColumn(
        part, F.pmod(F.xxhash64("row_id"), F.lit(_buckets(count))))
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", part).agg(F.count("*").alias("n")).select(
        "shard", part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", part).orderBy("row_id", "place")
    return (placed.withColumn("slot", F.row_number().over(order) - 1)
            .join(offsets, ["shard", part])
            .withColumn("slot", (F.col("slot") + F.col("offset")).cast("long"))
            .drop(part, "offset"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` has (doc_id, text). A document's size is its UTF-8 bytes plus one;
    a null text is sized as the empty one. Equal texts share a shard. Repeated
    rows each get a slot; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        F.col("doc_id").alias("row_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("place")).checkpoint()
    return balanced_shards(sized, shards).select(
        F.col("row_id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
