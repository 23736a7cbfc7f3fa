"""Find benchmark passages inside documents by winnowed word fingerprints.

A benchmark item is a set of windows of ``WINDOW`` consecutive words; an item
with fewer words is one window. A document word inside an occurrence of any
window is a hit.

Both sides keep the least hash of every ``WINDOW - SHINGLE + 1`` neighbouring
five-word shingles (winnowing). A shared window holds exactly that many, so
both sides keep the same one: equal fingerprints lead to every shared window,
and the few windows around a matching fingerprint are then compared whole.
Words are ASCII letters (any case) and digits and all non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.config import ship_package
from delayscope.llm.columns import free_name
from delayscope.llm.words import (
    ALNUM,
    LOWER,
    Words,
    find_words,
    mix,
    row_spans,
    shingles,
    slices,
    winnow,
)

WINDOW = 10
SHINGLE = 5
GUARD = WINDOW - SHINGLE + 1
#: Benchmark text sent to the workers at once; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct windows of ``length`` words, sorted by hash, with the items that hold each."""

    length: int
    hashes: np.ndarray
    prints: np.ndarray
    spans: np.ndarray
    items: np.ndarray


def _window_hash(words: Words, at: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words.hash[at + j]
    return mix(total)


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed shingles: their hashes, and the index of the first word of each."""
    hashes, at = shingles(words, SHINGLE)
    kept = winnow(hashes, words.row[at], GUARD)
    return hashes[kept], at[kept]


def index_items(names: list[str], texts: pa.ChunkedArray) -> tuple[list[str], list[Windows]]:
    """The windows of all items, by window length."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    prints = [np.empty(0, np.uint64)]
    for part in slices(texts):
        words = find_words(part, ALNUM, LOWER)
        spans = row_spans(words.row, len(part))
        prints.append(_fingerprints(words)[0])
        counts = np.diff(spans)
        for length in np.unique(np.minimum(counts[counts > 0], WINDOW)):
            rows = counts >= WINDOW if length == WINDOW else counts == length
            starts = np.arange(len(words.hash) - length + 1)
            starts = starts[(words.row[starts] == words.row[starts + length - 1])
                            & rows[words.row[starts]]]
            found.setdefault(int(length), []).append(
                (_window_hash(words, starts, int(length)), words.row[starts] + part.first))
    tables = []
    for length, parts in sorted(found.items()):
        pairs = np.unique(np.rec.fromarrays([np.concatenate([p[0] for p in parts]),
                                             np.concatenate([p[1] for p in parts])],
                                            names="window,source"))
        hashes, first = np.unique(pairs.window, return_index=True)
        tables.append(Windows(length, hashes, np.unique(np.concatenate(prints)),
                              np.r_[first, len(pairs)], pairs.source.astype(np.int64)))
    return names, tables


def _lookup(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in a sorted array, or -1."""
    if not len(hashes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where(hashes[at] == wanted, at, -1)


def _occurrences(words: Words, table: Windows) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows of the table in the texts, and which window each is."""
    last = len(words.hash) - table.length
    if last < 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if table.length == WINDOW:
        prints, at = _fingerprints(words)
        at = at[_lookup(table.prints, prints) >= 0]
        starts = np.unique(at[:, None] - np.arange(GUARD))
        starts = starts[(starts >= 0) & (starts <= last)]
    else:
        starts = np.arange(last + 1)
    starts = starts[words.row[starts] == words.row[starts + table.length - 1]]
    window = _lookup(table.hashes, _window_hash(words, starts, table.length))
    return starts[window >= 0], window[window >= 0]


def _match(part, words: Words, tables: list[Windows], before: list[list[int]]):
    """Per row: covered word ranges (flat start, end, ...), hits, and (row, item) pairs."""
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    base = row_spans(words.row, len(part))
    for row, ranges in enumerate(before):
        if ranges:
            edges[base[row] + np.asarray(ranges[0::2])] += 1
            edges[base[row] + np.asarray(ranges[1::2])] -= 1
    pairs = [np.empty((0, 2), np.int64)]
    for table in tables:
        starts, window = _occurrences(words, table)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + table.length, -1)
        if len(starts):
            seen = np.unique(np.stack([words.row[starts], window], axis=1), axis=0)
            size = table.spans[seen[:, 1] + 1] - table.spans[seen[:, 1]]
            within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            items = table.items[np.repeat(table.spans[seen[:, 1]], size) + within]
            pairs.append(np.stack([np.repeat(seen[:, 0], size), items], axis=1))
    covered = np.cumsum(edges[:-1]) > 0
    hits = np.bincount(words.row[covered], minlength=len(part))
    ranges: list[list[int]] = [[] for _ in range(len(part))]
    for row in np.flatnonzero(hits):
        inside = np.r_[False, covered[base[row]:base[row + 1]], False]
        ranges[row] = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
    return ranges, hits, np.unique(np.concatenate(pairs), axis=0)


def _scanner(index, text: str, state: tuple[str, ...], first: bool, keep: list[str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables = index.value
        for batch in batches:
            known = batch.schema.names
            spans_before = None if first else batch.column(known.index(state[0])).to_pylist()
            items_before = None if first else batch.column(known.index(state[1])).to_pylist()
            spans, items, counts, hit = [], [], [], []
            for part in slices(batch.column(known.index(text))):
                words = find_words(part, ALNUM, LOWER)
                rows = slice(part.first, part.first + len(part))
                ranges, hits, pairs = _match(part, words, tables,
                                             [] if first else spans_before[rows])
                found = [set() if first else set(x) for x in
                         (range(len(part)) if first else items_before[rows])]
                for row, item in pairs.tolist():
                    found[row].add(names[item])
                spans += ranges
                items += [sorted(x) for x in found]
                counts.append(words.per_row(len(part)))
                hit.append(hits)
            whole = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (counts, hit)]
            new = [pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())),
                   *(pa.array(x, pa.int64()) for x in whole)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(known.index(name)) for name in keep] + new, [*keep, *state])
    return scan


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], pa.ChunkedArray]]:
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                         F.coalesce("text", F.lit("")).alias("text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        yield rows.column("name").to_pylist(), rows.column("text")


def scan_documents(docs: DataFrame, items: DataFrame, keep: list[str],
                   block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, tuple[str, ...]]:
    """The ``keep`` columns of all documents and what was found in each.

    The second value names four added columns: covered word ranges, items with
    an occurring window (sorted as strings), number of words, number of hits.
    The benchmark goes to the workers in blocks of ``block_bytes`` of text, and
    each block is one more pass over the documents, without a shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)
    state = tuple(free_name(docs.columns, name)
                  for name in ("hit_ranges", "hit_items", "n_words", "n_hit"))
    added = [T.StructField(state[0], T.ArrayType(T.LongType())),
             T.StructField(state[1], T.ArrayType(T.StringType())),
             T.StructField(state[2], T.LongType()), T.StructField(state[3], T.LongType())]
    blocks = list(_item_blocks(items, block_bytes))
    out = docs.select(*dict.fromkeys([*keep, "text"]))
    for k, block in enumerate(blocks):
        index = spark.sparkContext.broadcast(index_items(*block))
        names = keep if k == len(blocks) - 1 else list(dict.fromkeys([*keep, "text"]))
        schema = T.StructType([docs.schema[name] for name in names] + added)
        out = out.mapInArrow(_scanner(index, "text", state, k == 0, names), schema)
    return out, state


def contamination_report(docs: DataFrame, items: DataFrame,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found.

    ``docs`` has (doc_id, text), ``items`` (item_id, text). Null and empty
    texts have no words; repeated documents each get their row; an item id is
    listed once however many rows carry it, a null id as the empty string. An
    empty benchmark leaves every document clean.
    """
    found, (_, listed, n_words, n_hit) = scan_documents(docs.select("doc_id", "text"), items,
                                                        ["doc_id"], block_bytes)
    return found.select(
        "doc_id", F.col(n_words).alias("n_words"), F.col(n_hit).alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        (F.col(n_hit) > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    found, state = scan_documents(docs, items, docs.columns)
    return found.where(F.col(state[3]) == 0).select(*docs.columns)
