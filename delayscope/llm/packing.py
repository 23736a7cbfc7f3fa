"""Pack documents into training sequences of several permitted lengths.

Lengths are counted in characters, plus one for the mark that ends a document.
Documents are packed by best fit, longest first: each goes where it leaves the
least room, and a new sequence is opened in the cheapest length that fits. How
short a new sequence may be is tried over all permitted lengths, the cheapest
packing is kept, and in the end each sequence shrinks to the shortest permitted
length that holds its content. Documents longer than any sequence are cut.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import ship_package

#: Permitted sequence lengths and what a sequence of each costs to train on: in
#: proportion to its length, and for attention to the square of it.
COSTS = {length: length + length ** 2 / 65536 for length in (2048, 4096, 8192, 16384)}
BLOCK_BYTES = 16 << 20  # text that is packed together in one group



def _pack(lengths: list[int], costs: Mapping[int, float], least: int) -> list[list[int]]:
    """Best fit for lengths in falling order; new sequences have at least ``least``."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free length and number of every open sequence, sorted
    for item, length in enumerate(lengths):
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in costs if c >= max(length, least)), key=lambda c: (costs[c], c))
            number = len(bins)
            bins.append([])
        bins[number].append(item)
        if free > length:
            insort(room, (free - length, number))
    return bins


def best_packing(lengths: list[int], costs: Mapping[int, float]) -> list[tuple[int, list[int]]]:
    """The cheapest packing found, as permitted length and items of every sequence.

    ``lengths`` must fall and fit the longest sequence.
    """
    def shrunk(items: list[int]) -> int:
        used = sum(lengths[i] for i in items)
        return min((c for c in costs if c >= used), key=lambda c: (costs[c], c))

    packings = [[(shrunk(items), items) for items in _pack(lengths, costs, least)]
                for least in sorted(costs)]
    return min(packings, key=lambda packing: sum(costs[c] for c, _ in packing))


def _packer(costs: dict[int, float]):
    longest = max(costs)

    def pack(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        docs = docs.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        size = pc.add(pc.utf8_length(docs["text"]), 1).to_pylist()
        pieces = sorted(((min(longest, n - at), row, at) for row, n in enumerate(size)
                         for at in range(0, n, longest)), key=lambda p: (-p[0], p[1], p[2]))
        ids, texts = docs["doc_id"].to_pylist(), docs["text"]
        longs = pa.list_(pa.int64())
        schema = pa.schema([("sequence_id", pa.int64()), ("capacity", pa.int32()),
                            ("used", pa.int32()), ("doc_ids", pa.list_(docs["doc_id"].type)),
                            ("starts", longs), ("lengths", longs), ("texts", pa.list_(pa.string()))])
        rows = []
        for number, (capacity, items) in enumerate(best_packing([p[0] for p in pieces], costs)):
            held = [pieces[i] for i in items]
            rows.append({
                "sequence_id": (key[0].as_py() << 32) + number, "capacity": capacity,
                "used": sum(p[0] for p in held), "doc_ids": [ids[row] for _, row, _ in held],
                "starts": [at for _, _, at in held],
                "lengths": [min(n, size[row] - 1 - at) for n, row, at in held],
                "texts": [texts[row].as_py()[at:at + n] for n, row, at in held]})
        return pa.Table.from_pylist(rows, schema)
    return pack


def packed_sequences(docs: DataFrame, costs: Mapping[int, float] = COSTS,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per training sequence, with the documents, or parts of them, that it holds.

    ``docs`` has (doc_id, text). ``starts`` and ``lengths`` say which characters
    of each document are in ``texts``; ``used`` also counts one end mark for
    each document's last part. Every character of every document is in exactly
    one sequence. Null and empty texts take up an end mark only; repeated rows
    are packed each by itself; other columns are ignored; an empty table gives
    none. Documents are packed in random groups of about ``block_bytes``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // block_bytes))
    kind = texts.schema["doc_id"].dataType.simpleString()
    group = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups))
    return texts.groupBy(group.alias("group")).applyInArrow(
        _packer(dict(costs)),
        f"sequence_id long, capacity int, used int, doc_ids array<{kind}>, starts array<long>, "
        "lengths array<long>, texts array<string>")
