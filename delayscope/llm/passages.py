"""Find passages that several documents share, and group their copies.

Any ``PARAGRAPH`` consecutive words are a paragraph here, wherever lines end. Its
MinHash is the least hash of its ``RUN``-word shingles, and documents with a
MinHash in common are compared. Neighbouring paragraphs mostly have the same
MinHash, so it is listed about once in seven words. One band of one value is enough:
passages of 50 words or more whose five-word shingles have a Jaccard similarity of
0.8 always have an equal paragraph, as each break in it costs both of them four
shingles or more.

The first document with a MinHash keeps the passage. Every other one is compared
with it in whole: the runs of words that both have are joined to the longest
passages whose exact similarity is 0.8 or more. Passages that lie within others
are grouped with them by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.config import ship_package, shared_dir
from delayscope.llm.groups import components
from delayscope.llm.near_dup import SHINGLE, SIMILARITY, broadcast_ids
from delayscope.llm.words import ALNUM, LOWER, Texts, find_words, row_spans, shingles, slices, winnow

PARAGRAPH = 25
RUN = 12
#: Fewer words in common are no passage.
LEAST_WORDS = 20
PAIR_ROWS = 200  # texts split into words at once


def _list_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different MinHashes of a text's paragraphs; a shorter text is one paragraph."""
    window = PARAGRAPH - RUN + 1
    for batch in batches:
        for part in slices(batch.column(1)):
            words = find_words(part, ALNUM, LOWER)
            hashes, at = shingles(words, RUN)
            row = words.row[at]
            few = np.flatnonzero(np.bincount(row, minlength=len(part))[row] < window)
            few = few[np.lexsort((hashes[few], row[few]))]
            chosen = np.r_[winnow(hashes, row, window), few[np.unique(row[few], return_index=True)[1]]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(part.first + row[chosen])), pa.array(hashes[chosen].view(np.int64))],
                ["doc_id", "key"])


class _Text:
    """One text's words, its shingles in order of their hashes, and where its words stand."""

    def __init__(self, words: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.words, self.start, self.end = words, start, end
        self.shingles = np.zeros(max(len(words) - SHINGLE + 1, 0), dtype=np.uint64)
        for j in range(SHINGLE):
            self.shingles = self.shingles * np.uint64(0x9E3779B97F4A7C15) + words[j:j + len(self.shingles)]
        self._order: np.ndarray | None = None

    def places(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``order[low:high]`` are the places of each wanted shingle, in ascending order."""
        if self._order is None:
            self._order = np.argsort(self.shingles, kind="stable")
            self._sorted = self.shingles[self._order]
        return (self._order, np.searchsorted(self._sorted, wanted, "left"),
                np.searchsorted(self._sorted, wanted, "right"))


def _read_texts(part: Texts) -> Iterator[_Text]:
    words = find_words(part, ALNUM, LOWER)
    spans = row_spans(words.row, len(part))
    char = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
    for row in range(len(part)):
        own, base = slice(spans[row], spans[row + 1]), char[part.bounds[row]]
        yield _Text(words.hash[own], char[words.start[own]] - base, char[words.end[own]] - base)


def _agreeing(mine: np.ndarray, other: np.ndarray) -> int:
    """The number of equal words at the start."""
    n, at, step = min(len(mine), len(other)), 0, 64
    while at < n:
        end = min(at + step, n)
        differ = mine[at:end] != other[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 4 * step
    return n


def _common_runs(mine: _Text, kept: _Text) -> list[tuple[int, int, int]]:
    """Runs of words that both texts have: the place in each, and the length.

    Where the kept text has a run several times, the place nearest to the last
    run's continuation counts.
    """
    order, low, high = kept.places(mine.shingles)
    common = np.flatnonzero(high > low)
    runs: list[tuple[int, int, int]] = []
    shift = at = 0
    while at < len(common):
        i = int(common[at])
        options = order[low[i]:high[i]]
        near = int(np.searchsorted(options, i + shift))
        j = min((int(x) for x in options[max(near - 1, 0):near + 1]), key=lambda x: abs(x - i - shift))
        back = _agreeing(mine.words[:i][::-1], kept.words[:j][::-1])
        while runs and runs[-1][0] >= i - back:
            runs.pop()
        back = min(back, i - (runs[-1][0] + runs[-1][2])) if runs else back
        on = _agreeing(mine.words[i:], kept.words[j:])
        runs.append((i - back, j - back, back + on))
        shift = j - i
        at = int(np.searchsorted(common, i + on))
    return runs


def _chains(runs: list[tuple[int, int, int]]) -> Iterator[np.ndarray]:
    """Runs that follow each other in both texts.

    Short runs that stand elsewhere in the kept text are chance and left out.
    """
    chain: list[tuple[int, int, int]] = []
    for i, j, n in runs:
        if chain:
            last_i, last_j, last_n = chain[-1]
            ordered = j >= last_j + last_n
            if n < RUN and not (ordered and abs((j - i) - (last_j - last_i)) <= PARAGRAPH):
                continue
            if not ordered:
                yield np.array(chain)
                chain = []
        chain.append((i, j, n))
    if chain:
        yield np.array(chain)


def _passages(chain: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """The longest passages of a chain that are similar enough: start and end in both texts."""
    i, j, n = chain.T
    shared = np.cumsum(n - SHINGLE + 1)
    # A passage is similar if (1 + s) * shared shingles >= s * those of both texts, which is a
    # difference of a value at its end and one at its start.
    ends = (1 + SIMILARITY) * shared - SIMILARITY * (i + j + 2 * (n - SHINGLE + 1))
    starts = (1 + SIMILARITY) * (shared - n + SHINGLE - 1) - SIMILARITY * (i + j) - 1e-6
    parts = [(0, len(chain))]
    while parts:
        low, high = parts.pop()
        best = np.maximum.accumulate(ends[low:high][::-1])
        last = high - 1 - np.searchsorted(best, starts[low:high])
        first = int((i[last] + n[last] - i[low:high]).argmax())
        end, first = int(last[first]), low + first
        yield int(i[first]), int(i[end] + n[end]), int(j[first]), int(j[end] + n[end])
        parts += [p for p in ((low, first), (end + 1, high)) if p[0] < p[1]]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept_id, kept = None, None
    for batch in batches:
        rows, found = [], []
        for part in slices(batch.column(2), rows=PAIR_ROWS):
            for row, mine in enumerate(_read_texts(part), part.first):
                text = batch.column(3).slice(row, 1)
                if kept is None or kept_id != text:  # rows of one kept text mostly follow each other
                    kept_id, kept = text, next(_read_texts(next(slices(text))))
                for chain in _chains(_common_runs(mine, kept)):
                    for low, high, kept_low, kept_high in _passages(chain):
                        if min(high - low, kept_high - kept_low) >= LEAST_WORDS:
                            rows.append(row)
                            found.append((mine.start[low], mine.end[high - 1],
                                          kept.start[kept_low], kept.end[kept_high - 1]))
        at = pa.array(rows, pa.int64())
        places = np.array(found, dtype=np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, places.T)],
            ["doc_id", "kept_doc_id", "start", "end", "kept_start", "kept_end"])


def _grouped(found: DataFrame) -> DataFrame:
    """Passages with a group: those whose kept copies overlap or touch in one text."""
    places = found.select("kept_doc_id", "kept_start", "kept_end").distinct()
    before = Window.partitionBy("kept_doc_id").orderBy("kept_start", "kept_end").rowsBetween(
        Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("kept_doc_id").orderBy("kept_start", "kept_end").rowsBetween(
        Window.unboundedPreceding, 0)
    opened = F.when(F.coalesce(F.col("kept_start") > F.col("reached") + 1, F.lit(True)), F.col("kept_start"))
    groups = (places.withColumn("reached", F.max("kept_end").over(before)).withColumn("opened", opened)
              .select("kept_doc_id", "kept_start", "kept_end",
                      F.xxhash64("kept_doc_id", F.max("opened").over(so_far)).alias("group_id")).checkpoint())
    return found.join(broadcast_ids(groups), ["kept_doc_id", "kept_start", "kept_end"])


def _within_others(found: DataFrame, stay: DataFrame) -> DataFrame:
    """Groups whose kept copy lies in a passage that an earlier document keeps, and that one's group.

    Each is put under one such group, so that whatever it holds is in the last one's kept copy.
    """
    inner = stay.select(F.col("kept_doc_id").alias("doc_id"), F.col("group_id").alias("a"),
                        F.col("start").alias("low"), F.col("end").alias("high"))
    above = (found.where("kept_doc_id < doc_id").join(inner, "doc_id").where("start <= low and end >= high")
             .groupBy("a").agg(F.min(F.struct("kept_doc_id", "group_id")).alias("above"))
             .select("a", F.col("above.group_id").alias("b")).checkpoint())
    trees = components(above)
    trees = trees.union(trees.select(F.col("root").alias("node"), "root").distinct()).checkpoint()
    top = (trees.join(above, trees["node"] == above["a"], "left_anti")
           .join(stay, F.col("node") == F.col("group_id"))
           .select(F.col("root").alias("tree"), F.col("node").alias("root"),
                   F.col("kept_doc_id").alias("root_doc_id")))
    return (trees.withColumnRenamed("root", "tree").join(top, "tree").where("node != root")
            .select(F.col("node").alias("group_id"), "root", "root_doc_id"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage that another document has too, with its group.

    ``docs`` has (doc_id, text). A row gives the characters ``start`` to ``end``
    of a document, the ``group_id`` that all copies of the passage share, the
    document whose copy stays (``kept_doc_id``, the least id) and whether this
    one is to be removed. The rows of a document cover all of what it shares;
    they overlap where parts of a passage have other first documents. Texts of
    fewer than 20 words, null and empty ones have no rows, nor have passages
    that only one document repeats; rows that repeat an id count as one
    document; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    minima = texts.mapInArrow(_list_minima, f"doc_id {kind}, key long")
    shared = minima.groupBy("key").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"))
    # Stored first: Spark can split a hot key in a join of two plain inputs, not beside a grouping.
    shared = shared.where("kept_doc_id != last").select("key", "kept_doc_id").checkpoint()
    pairs = (minima.join(shared, "key").where("doc_id != kept_doc_id")
             .select("doc_id", "kept_doc_id").distinct().checkpoint())

    kept = texts.join(broadcast_ids(pairs.select("kept_doc_id").distinct().checkpoint()),
                      F.col("doc_id") == F.col("kept_doc_id"), "left_semi")
    found = (texts.join(broadcast_ids(pairs), "doc_id")
             .join(kept.select(F.col("doc_id").alias("kept_doc_id"), F.col("text").alias("kept_text")).hint("merge"),
                   "kept_doc_id")
             .select("doc_id", "kept_doc_id", "text", "kept_text")
             .mapInArrow(_compare, f"doc_id {kind}, kept_doc_id {kind}, start long, end long, "
                                   "kept_start long, kept_end long").checkpoint())
    found = _grouped(found).checkpoint()
    stay = found.groupBy("group_id", "kept_doc_id").agg(F.min("kept_start").alias("start"),
                                                        F.max("kept_end").alias("end")).checkpoint()
    roots = _within_others(found, stay).checkpoint()
    led = broadcast_ids(roots)
    found = found.select("doc_id", "start", "end", "group_id", "kept_doc_id").join(led, "group_id", "left").select(
        "doc_id", "start", "end", F.coalesce("root", "group_id").alias("group_id"),
        F.coalesce("root_doc_id", "kept_doc_id").alias("kept_doc_id"))
    stay = stay.join(led, "group_id", "left_anti").select(
        F.col("kept_doc_id").alias("doc_id"), "start", "end", "group_id", "kept_doc_id")
    return found.union(stay).distinct().withColumn("removed", F.col("doc_id") != F.col("kept_doc_id"))
