"""Group spelling variants: words one letter apart, led by the frequent form.

The vocabulary is counted over all texts. Its words form two tries, one read
from the front and one from the back, whose nodes have numbers. A word cut at
a place is then a pair of integers, the node of what stands before and the node
of what stands behind. Leaving out one letter gives such a pair as well, so

* two words that differ in one letter share the pair that skips it, and
* a word with one letter more has, skipping it, the pair of the other word's cut.

Equal pairs mean equal letters, so the neighbours found are exact and complete.
At most one word of each letter shares a pair, which bounds every group.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.config import ship_package, work_dir
from delayscope.llm.term_runs import ascii_lower, word_lists

WORD = r"[a-zÀ-ÿ]+"
#: Words with fewer letters are often neighbours by chance.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How much more frequent a form must be than its variant.
FORM_RATIO = 10

HEAD = 3  # letters by which the words of a trie are dealt to tasks
HELD_WORDS = 400_000  # words that a task counts before it passes them on
ROWS = 100_000  # rows of a batch that a task returns

CUT, SKIP, SKIP_REPEATED = 0, 1, 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word, counts = re.compile(WORD), Counter()

    def held() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                            pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column(0):
            for words in word_lists(ascii_lower(text.as_py() or ""), word):
                counts.update(words)
                if len(counts) > HELD_WORDS:
                    yield held()
    yield held()


def vocabulary(docs: DataFrame) -> DataFrame:
    """Every word of the column ``text`` with its number of occurrences ``n``."""
    ship_package(docs.sparkSession)
    return (docs.select("text").mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Trie:
    """Numbers the nodes on the way to each word, for words that come in order.

    Only the way to the last word is kept. Nodes of fewer than ``HEAD`` letters
    can occur in several tasks and are numbered by their letters; the others
    belong to one task and are counted.
    """

    def __init__(self, task: int):
        self.last, self.path, self.next = "", [-1], task << 40

    def nodes(self, word: str) -> list[int]:
        """The nodes of the word's beginnings, from the empty one to the whole word."""
        shared = len(commonprefix((self.last, word)))
        path = self.path[:shared + 1]
        for depth in range(shared + 1, len(word) + 1):
            if depth < HEAD:
                path.append(((path[-1] + 1) << 21) - ord(word[depth - 1]) - 2)
            else:
                path.append(self.next)
                self.next += 1
        self.last, self.path = word, path
        return path


def _with_prefix_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie(TaskContext.get().partitionId())
    for batch in batches:
        nodes = pa.array([trie.nodes(word) for word in batch.column(0).to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), nodes], ["word", "n", "prefixes"])


def _node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie(TaskContext.get().partitionId())
    for batch in batches:
        before, behind, kind, words, counts = [], [], [], [], []

        def held() -> pa.RecordBatch:
            columns = [pa.array(before, pa.int64()), pa.array(behind, pa.int64()), pa.array(kind, pa.int8()),
                       pa.array(words, pa.string()), pa.array(counts, pa.int64())]
            for rows in (before, behind, kind, words, counts):
                rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["before", "behind", "kind", "word", "n"])

        for word, n, prefixes in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            suffixes = trie.nodes(word[::-1])[::-1]  # suffixes[i] is what begins at letter i
            before += prefixes + prefixes[:-1]
            behind += suffixes + suffixes[1:]
            kind += [CUT] * len(prefixes)
            # Of equal letters in a row, leaving out any gives the same word: only the first counts.
            kind += [SKIP_REPEATED if a == b else SKIP for a, b in zip(word, " " + word)]
            words += [word] * (2 * len(word) + 1)
            counts += [n] * (2 * len(word) + 1)
            if len(before) > ROWS:
                yield held()
        yield held()


def node_pairs(words: DataFrame) -> DataFrame:
    """Every cut of every word, and every letter left out, as a pair of trie nodes."""
    forward = (words.repartition(F.substring("word", 1, HEAD)).sortWithinPartitions("word")
               .mapInArrow(_with_prefix_nodes, "word string, n long, prefixes array<long>"))
    return (forward.repartition(F.substring(F.reverse("word"), 1, HEAD)).sortWithinPartitions(F.reverse("word"))
            .mapInArrow(_node_pairs, "before long, behind long, kind byte, word string, n long"))


def near_words(words: DataFrame) -> DataFrame:
    """Each word's number of near words and the most frequent one, where it has any.

    ``words`` has (word, n) without repeated words. ``best`` is a struct of the
    negated count and the word, so that the least is the most frequent one and
    the first in code-point order of equals. A near word that isn't more
    frequent than the word itself can be missing from ``best``.
    """
    pair = Window.partitionBy("before", "behind")
    word, skips = F.struct((-F.col("n")).alias("n"), "word"), F.col("kind") != CUT
    found = node_pairs(words).select(
        "word", "kind", word.alias("own"),
        F.count(F.when(skips, 1)).over(pair).alias("same_length"),
        F.count(F.when(F.col("kind") == SKIP, 1)).over(pair).alias("longer"),
        F.count(F.when(~skips, 1)).over(pair).alias("shorter"),
        F.min(F.when(skips, word)).over(pair).alias("best_same"),
        F.min(F.when(F.col("kind") == SKIP, word)).over(pair).alias("best_longer"),
        F.min(F.when(~skips, word)).over(pair).alias("best_shorter"))
    other = F.when(F.col("best_same") != F.col("own"), F.col("best_same"))
    near = found.select(
        "word",
        F.when(F.col("kind") == CUT, F.col("longer"))
        .when(F.col("kind") == SKIP, F.col("same_length") - 1 + F.col("shorter"))
        .otherwise(F.col("same_length") - 1).alias("n_near"),
        F.when(F.col("kind") == CUT, F.col("best_longer"))
        .when(F.col("kind") == SKIP, F.least(other, "best_shorter")).otherwise(other).alias("best"))
    return near.where(F.col("n_near") > 0)


def _with_roots(forms: DataFrame, largest: int) -> DataFrame:
    """Follow (word, form) to the last form.

    A form is ``FORM_RATIO`` times as frequent as its variant, which bounds the
    way; each round doubles the steps taken.
    """
    steps = max(1, math.ceil(math.log(max(largest, 2), FORM_RATIO)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_onward", "root").alias("root"))
    return roots


def spelling_groups(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """Each word with its near words' number, its more frequent form and the root of its group.

    ``docs`` has a column ``text``; others are ignored, null texts have no words,
    and repeated rows count again. Words are runs of Latin letters with A to Z
    in lower case; those of at least ``letters`` letters and ``count``
    occurrences are compared. Near words are one inserted, deleted or replaced
    letter apart. A word's ``form`` is its most frequent near word (of equals
    the first in code-point order), if that is ``FORM_RATIO`` times as frequent;
    ``root`` is the end of the chain of forms, or the word itself.
    """
    stored = work_dir(docs.sparkSession, "spelling_groups")
    read = docs.sparkSession.read.parquet
    (vocabulary(docs).where((F.length("word") >= letters) & (F.col("n") >= count))
     .write.parquet(f"{stored}/words"))
    words = read(f"{stored}/words")

    nothing = words.select("word", F.lit(0).cast("long").alias("n_near"),
                           F.lit(None).cast("struct<n: long, word: string>").alias("best"), "n")
    near = near_words(words).withColumn("n", F.lit(None).cast("long")).unionByName(nothing)
    best = near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                    F.min("best").alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    best.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                F.when(is_form, -F.col("best.n")).alias("form_n")).write.parquet(f"{stored}/forms")
    forms = read(f"{stored}/forms")

    largest = forms.agg(F.max("form_n")).first()[0] or 0
    roots = _with_roots(forms.where(F.col("form").isNotNull()), largest)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
