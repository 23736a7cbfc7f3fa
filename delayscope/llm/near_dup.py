"""Group near-duplicate documents by weighted MinHash signatures made with darts.

A document is a weighted set: its five-word shingles, each with its number of
occurrences. Darts fall at random, but the same for everyone, on the plane of
an element's weight and a dart's rank; a document gets those that fall within
its elements' weights. Every dart belongs to one of the signature's
coordinates, and the earliest dart of each is kept. Two documents agree in a
coordinate as often as their weighted Jaccard similarity says, and the number of
darts doesn't depend on the document's length times the signature's.

Bands of the signature bring likely pairs together; their exact weighted
similarity then decides, and groups are connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.config import ship_package, shared_dir
from delayscope.llm.columns import free_name
from delayscope.llm.groups import link_buckets
from delayscope.llm.words import ALNUM, LOWER, Texts, find_words, mix, row_spans, shingles, slices

SHINGLE = 5
SIMILARITY = 0.8
#: A pair shares a band in 99.93 of 100 cases at a similarity of 0.8, in 31 at 0.5.
BANDS, BAND_ROWS = 24, 6
#: Document ids that may be sent to all workers.
BROADCAST_IDS = 1_000_000

_U = np.uint64
#: Chances of at most 0, 1, 2, ... darts in a cell of unit size.
_DARTS = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, n + 1), dtype=float) for n in range(12)])


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the number of the repetition."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def signatures(element: np.ndarray, weight: np.ndarray, row: np.ndarray, rows: int,
               size: int) -> np.ndarray:
    """The earliest dart of every coordinate for each row's weighted set.

    ``element`` are hashes, distinct within a row; ``weight`` is positive. Rows
    without elements have no darts (the greatest value everywhere).
    """
    none = np.iinfo(np.uint64).max
    earliest = np.full(rows * size, none, dtype=np.uint64)
    total = np.bincount(row, weights=weight, minlength=rows)
    # Enough ranks that each coordinate most likely gets a dart; more follow where one doesn't.
    ranks = np.ceil(size * (log(size) + 2) / np.maximum(total, 1e-9)).astype(np.int64)
    base = np.zeros(rows, dtype=np.int64)
    open_rows = total > 0
    while open_rows.any():
        held = np.flatnonzero(open_rows[row])
        cell, number = _repeat(np.ceil(weight[held]).astype(np.int64) * ranks[row[held]])
        cell = held[cell]
        level, rank = np.divmod(number, ranks[row[cell]])
        rank += base[row[cell]]
        seed = mix(element[cell] + mix((level.astype(_U) << _U(32)) + rank.astype(_U) + _U(1)))
        darts = np.searchsorted(_DARTS, (seed >> _U(11)) * 2.0 ** -53, "right")
        at, dart = _repeat(darts)
        place = mix(seed[at] + dart.astype(_U) + _U(1))
        at_row = row[cell[at]]
        height = level[at] + (place >> _U(40)) * 2.0 ** -24
        coordinate = (place & _U(0xFFFFFF)).astype(np.int64) % size
        when = (rank[at].astype(_U) << _U(44)) | (mix(place) >> _U(20))
        hit = height < weight[cell[at]]
        np.minimum.at(earliest, (at_row * size + coordinate)[hit], when[hit])
        base += ranks
        open_rows &= (earliest.reshape(rows, size) == none).any(axis=1)
    return earliest.reshape(rows, size)


def weighted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, distinct within a text, their counts, and each one's row.

    A text with fewer words than a shingle has one, of all its words.
    """
    words = find_words(texts, ALNUM, LOWER)
    hashes, at = shingles(words, SHINGLE)
    spans = row_spans(words.row, len(texts))
    short = np.flatnonzero((np.diff(spans) > 0) & (np.diff(spans) < SHINGLE))
    whole = np.array([mix(np.array([hash(tuple(words.hash[spans[r]:spans[r + 1]].tolist()))
                                    & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))[0] for r in short],
                     dtype=np.uint64)
    hashes, row = np.r_[hashes, whole], np.r_[words.row[at], short]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])] if len(row) else row > 0
    first = np.flatnonzero(new)
    return hashes[first], np.diff(np.r_[first, len(row)]), row[first]


def _band_keys(texts: Texts) -> list[np.ndarray | None]:
    element, weight, row = weighted_shingles(texts)
    found = signatures(element, weight.astype(float), row, len(texts), BANDS * BAND_ROWS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for j in range(BAND_ROWS):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + found[:, j::BAND_ROWS])
    some = np.bincount(row, minlength=len(texts)) > 0
    return [k if has else None for k, has in zip(keys.view(np.int64), some, strict=True)]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [k for part in slices(batch.column(2)) for k in _band_keys(part)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "node", "keys"])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles as a plain set: the n-th occurrence of one is an element of its own."""
    for batch in batches:
        sets: list[np.ndarray] = []
        for part in slices(batch.column(1)):
            element, weight, row = weighted_shingles(part)
            which, number = _repeat(weight)
            values = mix(element[which] + number.astype(_U)).view(np.int64)
            sets += np.split(values, row_spans(row[which], len(part))[1:-1])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                         ["node", "held"])


def broadcast_ids(wanted: DataFrame) -> DataFrame:
    """A stored table of ids, to be broadcast in a join if it is short enough."""
    return F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted


def _grouped(docs: DataFrame) -> DataFrame:
    """The group of every document, and the hash ``node`` that tells texts of one id apart."""
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = docs.select("doc_id", F.xxhash64("text").alias("node"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(_sign, f"doc_id {kind}, node long, keys array<long>").checkpoint()
    nodes = signed.where("keys is not null").groupBy("node").agg(
        F.min("doc_id").alias("lead"), F.first("keys").alias("keys"))
    members = nodes.select("node", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(shared.select("key"), "key").select("key", "node").checkpoint()

    wanted = members.select("node").distinct().join(nodes.select("node", "lead"), "node").checkpoint()
    one = broadcast_ids(wanted).select(F.col("node").alias("_node"), "lead")
    sets = (texts.join(one, (texts["node"] == one["_node"]) & texts["doc_id"].eqNullSafe(one["lead"]),
                       "left_semi").select("node", "text")
            .mapInArrow(_list_shingles, "node long, held array<long>")
            .dropDuplicates(["node"]).checkpoint())
    roots = link_buckets(members, sets, SIMILARITY)

    rooted = signed.select("doc_id", "node", F.col("keys").isNull().alias("wordless")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lead = rooted.where("not wordless").groupBy("root").agg(F.min("doc_id").alias("lead"))
    grouped = rooted.join(lead, "root", "left").select(
        "doc_id", "node", F.when(F.col("wordless"), F.col("doc_id")).otherwise(F.col("lead")).alias("group_id"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``group_id`` is the least document id in it.

    ``docs`` has (doc_id, text). Documents are near duplicates from a weighted
    similarity of 0.8 on; ``kept`` marks one document of each group. Texts
    without words, null ones too, are like no other. Rows that repeat an id are
    separate documents with the same id, all kept or none. Other columns are
    ignored; an empty table has no groups.
    """
    return _grouped(docs).drop("node")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each group of near duplicates."""
    groups = _grouped(docs).checkpoint()
    mark = free_name(docs.columns, "text_hash")
    gone = groups.where("not kept").select("doc_id", F.col("node").alias(mark)).distinct()
    kept = docs.withColumn(mark, F.xxhash64("text")).join(broadcast_ids(gone), ["doc_id", mark], "left_anti")
    repeated = groups.where("kept").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["doc_id", mark])  # repeated rows of one id and text are copies
    return kept.select(*docs.columns)
