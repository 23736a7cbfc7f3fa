"""How much the sources of a language differ in the terms they use.

A term's share in a source is p, in thousand millionths; against another share q
it adds (p - q)^2 / q to the divergence. Most terms of a vocabulary have the same
few counts in most sources, mostly none. Each block of the vocabulary is
therefore put in an order that brings equal counts together, and a source becomes
a column of runs. Two sources change only where one of their runs ends, so their
sum takes one product for each stretch between such places, not one for each term.

All arithmetic is in integers, and the blocks' sums can be added in any order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayscope.config import ship_package, work_dir
from delayscope.llm.term_runs import ascii_lower, word_lists

#: ASCII letters in lower case and every character beyond ASCII.
TERM = r"[^\x00-`{-\x7F]+"
#: Documents of a language that a term must occur in.
LEAST_DOCS = 3
#: Terms reported of a source, at most.
TOP_TERMS = 200

BLOCK_TERMS = 20_000
TILE = 64  # sources of each side whose columns are compared in one task
HELD_TERMS = 400_000  # terms that a task counts before it passes them on

_COUNTS = "lang string, source string, term string, n long, docs long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    term = re.compile(TERM)
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in groups.items():
            terms = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                 pa.array(terms, pa.string()), pa.array(list(counts.values()), pa.int64()),
                 pa.array([docs[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "docs"])
        groups.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            counts, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            seen: set[str] = set()
            for words in word_lists(ascii_lower(text.as_py()), term):
                counts.update(words)
                seen.update(words)
            docs.update(seen)
            size += len(counts)
            if size > HELD_TERMS:
                yield from held()
                size = 0
    yield from held()


def term_counts(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Occurrences ``n`` of each language's terms in each source, and in all (``lang_n``).

    Terms in fewer than ``least_docs`` documents of the language are left out.
    ``once`` is true in one row of each term.
    """
    ship_package(docs.sparkSession)
    term = Window.partitionBy("lang", "term")
    counted = (docs.select("lang", "source", "text").mapInArrow(_count, _COUNTS)
               .repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return counted.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
        F.sum("docs").over(term).alias("_docs"), (F.min("source").over(term) == F.col("source")).alias("once"),
    ).where(F.col("_docs") >= least_docs).drop("_docs")


def source_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Each source's number within its language, its terms' total, and the language's figures."""
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("once").alias("terms"))
    lang = Window.partitionBy("lang")
    return docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce(F.sum("terms").over(lang), F.lit(0)).alias("vocabulary"),
        F.coalesce(F.sum("total").over(lang), F.lit(0)).alias("lang_total"),
        (F.row_number().over(lang.orderBy("source")) - 1).alias("number"),
        F.count(F.lit(1)).over(lang).alias("sources"))


def _share(count: str, total: str) -> Column:
    """1 + floor(10^9 * (count + 1) / (total + vocabulary)).

    Long division in two steps keeps products small: it is exact up to nine
    million million occurrences of a term, from where on Spark reports an overflow.
    """
    parts, whole = f"({count} + 1L) * 1000000L", f"greatest(1L, {total} + vocabulary)"
    return F.expr(f"1L + ({parts} div {whole}) * 1000L + ({parts} % {whole}) * 1000L div {whole}")


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and its value."""
    start = np.flatnonzero(np.r_[len(column) > 0, column[1:] != column[:-1]])
    return start, column[start]


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def run_sums(shares: np.ndarray, pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The divergence of each pair of rows of ``shares``, summed over the columns, both ways."""
    # The row with most distinct values sorts first, so that the others' long runs last.
    changes = [np.count_nonzero(row != row[:1]) for row in shares]
    order = np.lexsort(shares[np.argsort(changes, kind="stable")]) if len(shares) else []
    columns = [runs(row[order]) for row in shares]
    for a, b in pairs:
        (start_a, value_a), (start_b, value_b) = columns[a], columns[b]
        start = np.union1d(start_a, start_b)
        length = np.diff(np.r_[start, shares.shape[1]])
        p = value_a[np.searchsorted(start_a, start, "right") - 1]
        q = value_b[np.searchsorted(start_b, start, "right") - 1]
        yield int(_divergence(p, q) @ length), int(_divergence(q, p) @ length)


def _compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Partial sums of one block of terms, for the sources of two tiles."""
    lang, block, left, right = (k.as_py() for k in key)
    heads = table.filter(pc.is_null(table["term"])).sort_by("number")
    entries = table.filter(pc.is_valid(table["term"]))
    number, none = heads["number"].to_numpy(), heads["share"].to_numpy()
    term = entries["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(none[:, None], len(term.dictionary), axis=1)
    shares[np.searchsorted(number, entries["number"].to_numpy()), term.indices.to_numpy()] = entries["share"].to_numpy()

    tile = heads["tile"].to_numpy()
    pairs = [(a, b) for a in np.flatnonzero(tile == left)
             for b in np.flatnonzero(tile == right) if number[a] < number[b]]
    sources, items, values = [], [], []
    names = heads["source"].to_pylist()
    # Terms that none of these sources has are in no entry: the first block counts
    # every term as absent, and each block takes that back for the terms it holds.
    absent = (heads["vocabulary"][0].as_py() if block == 0 else 0) - shares.shape[1]
    for (a, b), sums in zip(pairs, run_sums(shares, pairs), strict=True):
        for one, other, value in ((a, b, sums[0]), (b, a, sums[1])):
            sources.append(names[one])
            items.append(names[other])
            values.append(value + absent * int(_divergence(none[one], none[other])))
    return pa.table({"lang": pa.array([lang] * len(values), pa.string()), "source": pa.array(sources, pa.string()),
                     "item": pa.array(items, pa.string()), "value": pa.array(values, pa.int64())})


def source_pairs(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The divergence of every source from every other one of its language.

    The result has a row for every ordered pair, and so has the work; terms are
    dealt to blocks and sources to tiles, which bounds what a task holds.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("vocabulary") / BLOCK_TERMS))
    heads = totals.select("lang", "number", "sources", "source", F.lit(None).cast("string").alias("term"),
                          _share("0", "total").alias("share"), "vocabulary",
                          F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    entries = counts.join(totals, ["lang", "source"]).select(
        "lang", "number", "sources", F.lit(None).cast("string").alias("source"), "term",
        _share("n", "total").alias("share"), F.lit(None).cast("long").alias("vocabulary"),
        F.pmod(F.xxhash64("term"), blocks).alias("block"))
    others = F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / TILE))
    dealt = (heads.unionByName(entries).withColumn("tile", F.floor(F.col("number") / TILE))
             .withColumn("other", F.explode(others))
             .select("lang", "block", F.least("tile", "other").alias("left"), F.greatest("tile", "other").alias("right"),
                     "tile", "number", "source", "term", "share", "vocabulary"))
    sums = dealt.groupBy("lang", "block", "left", "right").applyInArrow(
        _compare, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does, with their divergence."""
    shares = counts.join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"),
        _share("lang_n", "lang_total").alias("q"))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Sources of each language compared in pairs, and each source's most typical terms.

    ``docs`` has (text, lang, source); nulls count as empty strings, repeated
    rows count again, and other columns are ignored. Rows of ``part`` "pair" give
    the divergence of ``source`` from the source ``item``, those of "term" that
    of its use of the term ``item`` from the whole language's, the first
    ``top_terms`` of them. Equal values rank by ``item`` in code-point order. A
    source without terms is compared too; the only source of a language has no
    pairs; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stored = work_dir(spark, "source_divergence")
    term_counts(docs, least_docs).write.parquet(f"{stored}/counts")
    counts = spark.read.parquet(f"{stored}/counts")
    source_totals(docs, counts).write.parquet(f"{stored}/totals")
    totals = spark.read.parquet(f"{stored}/totals")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_pairs(counts, totals).select("*", F.lit("pair").alias("part"), rank.alias("rank"))
    terms = typical_terms(counts, totals).select("*", F.lit("term").alias("part"), rank.alias("rank"))
    return pairs.select(columns).unionByName(terms.where(F.col("rank") <= top_terms).select(columns))
