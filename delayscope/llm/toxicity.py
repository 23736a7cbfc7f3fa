"""Toxicity scores from averaged subword vectors and a linear softmax.

Every character n-gram of a word, with the word's two ends marked, falls into
one of ``BUCKETS`` hash buckets, and every bucket has a vector. A passage of
``PASSAGE_WORDS`` words is the mean of its n-grams' vectors, which a linear
softmax turns into the probability that it is toxic. A misspelt or inflected
insult that no training text has shares most n-grams with the known ones, and
so their vectors. A text scores as its worst passage does: one insult counts as
much in a book as in a comment.

Vectors and softmax are trained together in numpy on a bounded sample of
labelled texts. Labels are of whole texts, so after a first round over all
passages those of a toxic text that read like clean ones are left out. A fifth
of the sample is held back to turn the worst passage's logit into a text's
probability. For two classes the softmax depends on the difference of their
weights only, so each n-gram adds one number to a passage's logit; scoring
needs that number per bucket, whatever the vectors' length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.config import ship_package
from delayscope.llm.columns import free_name
from delayscope.llm.words import Texts, mix, slices

BUCKETS = 1 << 18
NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 4
DIMENSIONS = 12
#: Texts of each label that the model is trained on, at most.
TEXTS_PER_LABEL = 3000
#: Texts with more characters than this are scored, but not trained on.
TRAINING_CHARS = 20_000
ROUNDS = 3
BATCH = 1024
RATE = 0.3
#: Passages of toxic texts count as toxic above this share of the clean passages.
CLEAN_SHARE = 0.995
#: Score from which a text counts as toxic.
TOXIC = 0.7

_U = np.uint64


@cache
def _folded() -> np.ndarray:
    """Lower-case code point of every letter, digit and mark below 65536; 0 for the rest."""
    table = np.zeros(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalnum() or unicodedata.category(char)[0] == "M":
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class Passages:
    """The n-gram buckets of consecutive passages, and the text each passage is from."""

    bucket: np.ndarray
    passage: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.text)


def passages(texts: Texts) -> Passages:
    """Cut the texts of a slice into passages; a text without words has none."""
    starts = (texts.data & 0xC0) != 0x80
    bounds = np.r_[0, np.cumsum(starts)][texts.bounds]
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    codes = np.where(codes < 1 << 16, _folded()[codes & 0xFFFF], codes)
    # A zero before every text and at the end marks the ends of its first and last word.
    codes = np.insert(codes, bounds, 0)
    bounds = bounds + np.arange(len(bounds))

    inside = codes != 0
    first = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    text = np.searchsorted(bounds, first, "right") - 1
    before = np.searchsorted(text, np.arange(len(texts)))  # words in front of each text
    nth = (np.arange(len(first)) - before[text]) // PASSAGE_WORDS
    new = np.ones(len(first), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (nth[1:] != nth[:-1])
    passage_of_word = np.cumsum(new) - 1
    word = np.cumsum(inside & ~np.r_[False, inside[:-1]]) - 1

    gaps = np.r_[0, np.cumsum(~inside)]
    buckets, owners = [], []
    value = codes.astype(np.uint64)
    for n in range(2, max(NGRAMS) + 1):
        if len(codes) < n:
            break
        value = value[:-1] * _U(0x9E3779B97F4A7C15) + codes[n - 1:].astype(np.uint64)
        if n in NGRAMS:  # only the first and the last character may be an end mark
            at = np.flatnonzero(gaps[n - 1:-1] == gaps[1:len(gaps) - n + 1])
            buckets.append((mix(value[at]) >> _U(46)).astype(np.int32))
            owners.append(passage_of_word[word[at + 1]].astype(np.int32))
    return Passages(np.concatenate(buckets or [np.empty(0, np.int32)]),
                    np.concatenate(owners or [np.empty(0, np.int32)]), text[new])


@dataclass
class Model:
    """What each bucket adds to a passage's logit, and how a text's logit is read."""

    weight: np.ndarray
    scale: float = 0.0
    shift: float = -np.inf

    def score(self, texts: Texts) -> np.ndarray:
        """The probability that each text of a slice is toxic; 0 without words."""
        found = passages(texts)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, found.text, _logits(self.weight, found.bucket, found.passage, len(found)))
        read = np.isfinite(worst)
        return np.where(read, _probability(self.scale * np.where(read, worst, 0) + self.shift), 0.0)


def _probability(logit: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):  # a very low logit gives 0
        return 1 / (1 + np.exp(-logit))


def _logits(weight: np.ndarray, bucket: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    count = np.bincount(passage, minlength=n)
    return np.bincount(passage, weights=weight[bucket], minlength=n) / np.maximum(count, 1)


class _Trainer:
    """Vectors and softmax weights under gradient steps that shrink as gradients add up."""

    def __init__(self, bucket: np.ndarray, count: np.ndarray, rng: np.random.Generator):
        self.bucket, self.count, self.start = bucket, count, np.cumsum(count) - count
        self.vectors = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
        self.softmax = rng.normal(0, 0.1, DIMENSIONS + 1)  # the last one is the bias
        self.seen, self.seen_softmax = np.zeros(BUCKETS), np.zeros(DIMENSIONS + 1)

    def _of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of the chosen passages, and which of these each is from."""
        n = self.count[chosen]
        at = np.arange(n.sum()) + np.repeat(self.start[chosen] - (np.cumsum(n) - n), n)
        return self.bucket[at], np.repeat(np.arange(len(chosen)), n)

    def logits(self) -> np.ndarray:
        weight, out = self.vectors @ self.softmax[:-1], np.empty(len(self.count))
        for at in range(0, len(out), BATCH * 16):
            chosen = np.arange(at, min(at + BATCH * 16, len(out)))
            out[chosen] = _logits(weight, *self._of(chosen), len(chosen))
        return out + self.softmax[-1]

    def step(self, chosen: np.ndarray, toxic: np.ndarray, rate: float) -> None:
        bucket, owner = self._of(chosen)
        count, weight = self.count[chosen], self.softmax[:-1]
        error = _probability(_logits(self.vectors @ weight, bucket, owner, len(chosen))
                             + self.softmax[-1]) - toxic
        # Both gradients are products with the error that each bucket takes part in.
        share = np.bincount(bucket, weights=(error / count)[owner], minlength=BUCKETS)
        gradient = np.r_[share @ self.vectors, error.sum()]
        hit = np.flatnonzero(share)
        self.seen[hit] += share[hit] ** 2 * (weight @ weight) / DIMENSIONS
        self.vectors[hit] -= (rate * share[hit] / np.sqrt(self.seen[hit] + 1e-12))[:, None] * weight
        self.seen_softmax += gradient ** 2
        self.softmax -= rate * gradient / np.sqrt(self.seen_softmax + 1e-8)


def _calibrated(logit: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Scale and shift that turn a text's logit into its probability, by Newton's method.

    Texts are weighted so that ``toxic_share`` of them are toxic. Targets stay a
    little inside 0 and 1, so that a perfect split has a finite answer.
    """
    n = np.array([(~toxic).sum(), toxic.sum()])
    target = np.where(toxic, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = np.where(toxic, toxic_share / n[1], (1 - toxic_share) / n[0]) * len(logit)
    spread = max(float(logit.std()), 1e-9)
    x = np.c_[(logit - logit.mean()) / spread, np.ones(len(logit))]
    fit = np.array([1.0, np.log(toxic_share / (1 - toxic_share))])
    for _ in range(50):
        p = _probability(x @ fit)
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (weight * (p - target)) + 1e-3 * fit * [1, 0])
        fit -= np.clip(move, -1, 1)
        if np.abs(move).max() < 1e-6:
            break
    return float(fit[0] / spread), float(fit[1] - fit[0] * logit.mean() / spread)


def train(texts: pa.Array, toxic: np.ndarray, toxic_share: float | None = None) -> Model:
    """A model of labelled texts; the same texts in the same order give the same model.

    ``toxic_share`` is the share of toxic texts to expect, if it isn't that of
    ``toxic``. With fewer than five texts of a label nothing can be told apart:
    every text then scores 0.
    """
    toxic = np.asarray(toxic, dtype=bool)
    if min(toxic.sum(), (~toxic).sum()) < 5:
        return Model(np.zeros(BUCKETS))
    buckets, counts, owners = [], [], []
    for part in slices(texts):
        found = passages(part)
        buckets.append(found.bucket[np.argsort(found.passage, kind="stable")])
        counts.append(np.bincount(found.passage, minlength=len(found)))
        owners.append(found.text + part.first)
    count, text = np.concatenate(counts), np.concatenate(owners)
    # Every fifth text of either label is held back for the last step.
    held = np.zeros(len(toxic), dtype=bool)
    for label in (True, False):
        held[np.flatnonzero(toxic == label)[::5]] = True

    rng = np.random.default_rng(0)
    trainer = _Trainer(np.concatenate(buckets), count, rng)
    label, usable = toxic[text], ~held[text] & (count > 0)
    chosen = np.flatnonzero(usable)
    for turn in range(ROUNDS):
        if turn:
            logit = trainer.logits()
            clean = logit[usable & ~label]
            bar = np.quantile(clean, CLEAN_SHARE) if len(clean) else -np.inf
            chosen = np.flatnonzero(usable & (~label | (logit > bar)))
        order = rng.permutation(chosen)
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            trainer.step(batch, label[batch], RATE * (1 - turn / ROUNDS))

    worst = np.full(len(toxic), -np.inf)
    np.maximum.at(worst, text, trainer.logits() - trainer.softmax[-1])
    checked = held & np.isfinite(worst)
    if len(np.unique(toxic[checked])) < 2:
        return Model(np.zeros(BUCKETS))
    share = toxic.mean() if toxic_share is None else toxic_share
    scale, shift = _calibrated(worst[checked], toxic[checked], share)
    return Model((trainer.vectors @ trainer.softmax[:-1]).astype(np.float32), scale, shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> DataFrame:
    """At most ``per_label`` texts of each label, chosen by the hash of their ids.

    ``labels`` has (doc_id, toxic). Of repeated ids the higher label and the
    least text count; null and over-long texts are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    return (docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(few, "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> Model:
    """Train on documents whose label is in ``labels`` (doc_id, toxic)."""
    shares = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    sample = labelled_sample(docs, labels, per_label).toPandas().sort_values("doc_id")
    return train(pa.array(sample["text"], pa.large_string()), sample["toxic"].to_numpy() == 1, shares)


def _scorer(model, text: str, keep: list[str], score: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(part) for part in slices(batch.column(text))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [pa.array(np.concatenate([np.empty(0), *scores]))],
                [*keep, score])
    return run


def with_toxicity(docs: DataFrame, model: Model, column: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the probability that its whole ``text`` is toxic.

    Rows are scored each by itself; a text that is null or has no word scores 0.
    If ``column`` is taken, the new one gets a longer name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = free_name(docs.columns, column)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])
    return docs.mapInArrow(_scorer(spark.sparkContext.broadcast(model), "text", docs.columns, name), schema)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, chosen by checksum, whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document, by a model that never saw a held-out label.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, toxic). Other columns are
    ignored, repeated rows stay, and an empty table gives an empty report.
    """
    docs = docs.select("doc_id", "text")
    model = fit(docs, labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs, model, "score").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))
