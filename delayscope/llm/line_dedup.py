"""Remove passages of three or more lines that another document has already.

Every three consecutive lines of a text are hashed together. Of windows that
occur several times in the corpus the first stays, by document id and place;
the lines under all later ones go. Windows overlap, so a repeated passage of
any length is covered by merging them. Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.columns import free_name

LINES = 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not again for every element it's used for."""
    return F.transform(F.array(value), use)[0]


def _windows(lines: Column) -> Column:
    """Two hashes of every window of lines, which together tell windows apart at any scale."""
    starts = F.when(F.size(lines) >= LINES, F.sequence(F.lit(0), F.size(lines) - LINES)).otherwise(
        F.array().cast("array<int>"))

    def window(at: Column) -> Column:
        held = [lines[at + j] for j in range(LINES)]
        return F.struct(F.xxhash64(*held).alias("a"), F.xxhash64(F.lit(1), *held).alias("b"))
    return F.transform(starts, window)


def _without(lines: Column, starts: Column) -> Column:
    """The text of the lines that no window covers; ``starts`` is sorted."""
    def stretch(at: Column) -> Column:  # between window ``at - 1`` and window ``at``
        low = F.when(at == 0, 0).otherwise(F.get(starts, at - 1) + LINES)
        high = F.when(at == F.size(starts), F.size(lines)).otherwise(F.get(starts, at))
        return F.slice(lines, low + 1, F.greatest(high - low, F.lit(0)))
    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), stretch)), "\n")


def dedup_lines(docs: DataFrame, removed: str = "removed_windows") -> DataFrame:
    """Documents with later copies of three-line windows taken out of their text.

    ``docs`` has (doc_id, text) and any other columns, which stay. The column
    named by ``removed`` is added: how many windows were taken out, null if
    none were. A text of which nothing is left is empty. Texts of fewer lines
    than a window, and null texts, stay as they are. Rows equal in id and text
    are one document and are edited alike.
    """
    kept = docs.columns
    mark, lines, at, starts = (free_name([*kept, removed], name)
                               for name in ("text_hash", "lines", "at", "starts"))
    marked = docs.withColumn(mark, F.xxhash64("text"))
    place = F.struct("doc_id", mark, at)
    windows = (marked.where(F.instr("text", "\n") > 0)
               .select("doc_id", mark, F.posexplode(_once(F.split("text", "\n"), _windows)).alias(at, "w"))
               .select("w.a", "w.b", "doc_id", mark, at))
    repeated = (windows.groupBy("a", "b")
                .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where(F.col("first") != F.col("last")).select("a", "b", "first"))
    later = (windows.join(repeated, ["a", "b"]).where(place != F.col("first"))
             .groupBy(F.col("doc_id").alias("_id"), F.col(mark).alias("_mark"))
             .agg(F.array_sort(F.collect_set(at)).alias(starts)))
    joined = marked.join(later, marked["doc_id"].eqNullSafe(later["_id"])
                         & (marked[mark] == later["_mark"]), "left")
    text = F.when(F.col(starts).isNull(), F.col("text")).otherwise(
        _once(F.split("text", "\n"), lambda lines: _without(lines, F.col(starts))))
    return joined.select(*[text.alias("text") if name == "text" else marked[name] for name in kept],
                         F.size(starts).alias(removed) if removed else F.lit(None))


def documents_with_new_lines(docs: DataFrame) -> DataFrame:
    """Deduplicated documents, without those of which nothing is left."""
    removed = free_name(docs.columns, "removed_windows")
    return (dedup_lines(docs, removed)
            .where(F.col(removed).isNull() | (F.trim("text") != "")).drop(removed))
