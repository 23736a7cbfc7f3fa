"""Keep documents that read more like trusted text than like the raw corpus.

Every four-byte n-gram of a text falls into one of ``BUCKETS`` hash buckets.
Two multinomials over the buckets are estimated, one from documents labelled as
good and one from all documents, and a text's score is the mean log-likelihood
ratio of its n-grams. A text passes at ``THRESHOLD`` or above. Simple counts
reject very short and repetitive texts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.config import ship_package
from delayscope.llm.columns import free_name
from delayscope.llm.words import NON_SPACE, Texts, find_words, mix, shingles, slices, word_table

BUCKETS = 1 << 16
NGRAM = 4
#: Mean log ratio below which a text is far more typical of the rest of the corpus.
THRESHOLD = -0.5
#: Documents labelled as good that the trusted side is estimated from, at most.
TRUSTED_DOCS = 20_000

SYMBOLS = ~word_table(b"#*$%&|<>")
NOT_BREAK = word_table(b"\n")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket and the row of every n-gram that lies in one text."""
    n = len(texts.data) - NGRAM + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    value = np.zeros(n, dtype=np.uint32)
    for j in range(NGRAM):
        value = (value << np.uint32(8)) | texts.data[j:j + n]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.bounds))
    inside = row[:n] == row[NGRAM - 1:]
    bucket = mix(value[inside].astype(np.uint64)) >> np.uint64(48)
    return bucket.astype(np.int64), row[:n][inside]


def _within_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same row."""
    return mix(values ^ mix(row.astype(np.uint64) + np.uint64(1)))


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The ``COUNTS`` of every text of a slice."""
    rows = len(texts)
    words = find_words(texts, NON_SPACE)
    # Sums up to each byte, so that a text's count is a difference of two.
    starts = ((texts.data & 0xC0) != 0x80) & NON_SPACE[texts.data]
    chars, symbols = (np.r_[0, np.cumsum(x)][texts.bounds]
                      for x in (starts, SYMBOLS[texts.data]))

    lines = find_words(texts, NOT_BREAK)
    said = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row = lines.row[said]
    _, first = np.unique(_within_row(lines.hash[said], line_row), return_index=True)
    dup_lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[first], minlength=rows)

    hashes, at = shingles(words, 3)
    _, which, count = np.unique(_within_row(hashes, words.row[at]), return_inverse=True,
                                return_counts=True)
    repeated = np.zeros(len(words.row), dtype=bool)
    for j in range(3):
        repeated[at[count[which] > 1] + j] = True
    return [words.per_row(rows), np.diff(chars), np.diff(symbols), dup_lines,
            np.bincount(words.row[repeated], minlength=rows)]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(0)):
            bucket, row = ngram_buckets(part)
            raw += np.bincount(bucket, minlength=BUCKETS)
            trusted += np.bincount(bucket[good[part.first + row]], minlength=BUCKETS)
    held = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, raw[held], trusted[held])],
                                     ["bucket", "raw", "trusted"])


def log_ratios(docs: DataFrame, labels: DataFrame, trusted_docs: int = TRUSTED_DOCS) -> np.ndarray:
    """The log-likelihood ratio of every bucket, trusted text against all text.

    All documents count for the raw side. The trusted side takes documents
    labelled 1 in ``quality`` and not toxic, at most ``trusted_docs`` of them,
    chosen by hash. Without any, all ratios are 0.
    """
    ship_package(docs.sparkSession)
    good = (labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
            .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
            .withColumn("trusted", F.lit(True)))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select(
        "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    counts = (marked.mapInArrow(_count_buckets, "bucket long, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
              .toPandas())
    raw, trusted = np.ones(BUCKETS), np.ones(BUCKETS)  # one is added to every bucket
    raw[counts["bucket"]] += counts["raw"]
    trusted[counts["bucket"]] += counts["trusted"]
    if trusted.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())


def _scorer(ratios, text: str, keep: list[str], added: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in COUNTS]
            scores = [np.empty(0)]
            for part in slices(batch.column(text)):
                for known, new in zip(counts, text_counts(part), strict=True):
                    known.append(new)
                bucket, row = ngram_buckets(part)
                total = np.bincount(row, weights=ratios.value[bucket], minlength=len(part))
                scores.append(total / np.maximum(1, np.bincount(row, minlength=len(part))))
            new = [pa.array(np.concatenate(x), kind) for x, kind in
                   zip([*counts, scores], [pa.int64()] * len(COUNTS) + [pa.float64()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in keep] + new,
                                             [*keep, *added])
    return score


def _scored(docs: DataFrame, labels: DataFrame, keep: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """The ``keep`` columns with counts and score, and the names those have got."""
    names = {name: free_name(docs.columns, name) for name in (*COUNTS, "score")}
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, labels))
    schema = T.StructType([docs.schema[name] for name in keep]
                          + [T.StructField(names[name], T.LongType()) for name in COUNTS]
                          + [T.StructField(names["score"], T.DoubleType())])
    return docs.mapInArrow(_scorer(ratios, "text", keep, list(names.values())), schema), names


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, score and verdict of every document.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, quality, toxic). A null
    text has no words and fails; repeated rows are scored each by itself; other
    columns are ignored; an empty table gives an empty report.
    """
    scored, _ = _scored(docs.select("doc_id", "text"), labels, ["doc_id"])
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("score") >= THRESHOLD)).alias("kept"), "score")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    scored, names = _scored(docs, labels, docs.columns)
    failed = base_failed(F.col(names["n_words"]), F.col(names["n_repeat_words"]))
    return scored.where(~failed & (F.col(names["score"]) >= THRESHOLD)).select(*docs.columns)
