"""Bring chat records of different layouts into one form and format them for training.

A record's layout is told by which of the known nested field paths hold a
value, hashed into a fingerprint. Each known layout has a declarative mapping,
a SQL expression over those fields, that gives its turns. The turns are then
written with marks around them; the same marks inside a text are escaped in a
way that can be undone. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.llm.columns import free_name

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """The paths a layout always has, those it may have, and its turns as SQL."""

    name: str
    paths: tuple[str, ...]
    optional: tuple[str, ...]
    turns: str


def _said(role: str, field: str) -> str:
    return f"named_struct('role', '{role}', 'text', string({field}))"


def _if_any(role: str, field: str) -> str:
    return f"if({field} is null, array(), array({_said(role, field)}))"


_SPEAKER = ("CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
            "ELSE m.`from` END")

#: Message lists, question and answer pairs, and instructions with an optional input.
LAYOUTS = (
    Layout("messages", ("messages",), ("messages[].role", "messages[].content"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout("conversations", ("conversations",), ("conversations[].from", "conversations[].value"),
           f"transform(conversations, m -> named_struct('role', {_SPEAKER}, 'text', m.value))"),
    Layout("prompt", ("prompt", "response"), ("system",),
           f"concat({_if_any('system', 'system')}, array({_said('user', 'prompt')}, "
           f"{_said('assistant', 'response')}))"),
    Layout("instruction", ("instruction", "output"), ("input", "system"),
           f"concat({_if_any('system', 'system')}, array(named_struct('role', 'user', 'text', "
           "concat_ws('\\n\\n', instruction, nullif(input, ''))), "
           f"{_said('assistant', 'output')}))"),
)


def fingerprint(paths: list[Column]) -> Column:
    """The hash of a sorted list of paths, null entries left out."""
    return F.sha2(F.concat_ws("\n", *paths), 256)


def _has(schema: T.StructType, path: str) -> Column | None:
    """Whether a row holds a value at ``path``; None if the schema has no such field."""
    top, _, field = path.partition("[].")
    known = {f.name: f.dataType for f in schema.fields}
    if top not in known:
        return None
    if not field:
        return F.col(f"`{top}`").isNotNull()
    kind = known[top]
    if not (isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType)
            and field in kind.elementType.names):
        return None
    return F.exists(F.col(f"`{top}`"), lambda m: m[field].isNotNull())


def _with_missing_fields(records: DataFrame, layout: Layout) -> str:
    """The layout's SQL, with null for optional plain fields that the records lack."""
    sql = layout.turns
    for path in layout.optional:
        if "[]" not in path and path not in records.columns:
            sql = sql.replace(f"{path} is null", "true").replace(
                f"string({path})", "string(null)").replace(f"nullif({path}, '')", "string(null)")
    return sql


def canonical_turns(records: DataFrame, into: str = "turns",
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add a column with the turns of each record, an array of (role, text).

    Which mapping applies is decided row by row, so one DataFrame may hold
    several layouts, with null in the fields of the others. Fields no layout
    knows are ignored. A record that fits no layout, or several at once, gets
    null turns; one with an empty message list gets no turns.
    """
    paths = sorted({p for layout in layouts for p in (*layout.paths, *layout.optional)})
    held = {p: has for p in paths if (has := _has(records.schema, p)) is not None}
    mark = free_name([*records.columns, into], "layout")
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if not all(p in held for p in layout.paths) or any(
                "[]" in p and p not in held for p in layout.optional):
            continue
        prints = [fingerprint([F.lit(p) for p in sorted([*layout.paths, *some])])
                  for n in range(len(layout.optional) + 1)
                  for some in combinations(layout.optional, n)]
        turns = F.when(F.col(mark).isin(prints), F.expr(_with_missing_fields(records, layout))
                       .cast(TURNS)).otherwise(turns)
    marked = records.withColumn(mark, fingerprint([F.when(has, F.lit(p))
                                                   for p, has in held.items()]))
    return marked.withColumn(into, turns).drop(mark)


def gather_messages(rows: DataFrame) -> DataFrame:
    """One record per conversation from a table with one row per turn.

    ``rows`` has (conv_id, turn, role, text). Rows are ordered by turn, equal
    ones by role and text; repeated rows stay, nulls count as empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("content"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("messages"))


def _escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: Column) -> Column:
    """Segments of the formatted text, each with whether it counts in the loss.

    Joined, they read ``<|im_start|>role\\ntext<|im_end|>\\n`` for every turn.
    Only the texts of assistant turns count. Roles are written URL-encoded, so
    that any text can be a role.
    """
    def segments(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.array(
            F.struct(F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(_escape(F.coalesce(turn["text"], F.lit(""))).alias("text"),
                     (role == "assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turn(block: Column) -> Column:
        line = F.locate("\n", block)
        role = F.substring(block, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(F.url_decode(role).alias("role"),
                        _unescape(F.substring(block, line + 1, F.length(block))).alias("text"))
    return F.transform(blocks, turn)


def read_loss_text(segments: Column) -> Column:
    """All text that counts in the loss, unescaped, in order."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: _unescape(s["text"])), "")


def format_chats(records: DataFrame) -> DataFrame:
    """Add ``segments`` and ``formatted`` to records of any known layout.

    Both are null for records of no known layout. The names must be free.
    """
    turns = free_name(records.columns, "turns")
    told = canonical_turns(records, turns)
    return (told.withColumn("segments", format_turns(F.col(turns))).drop(turns)
            .withColumn("formatted", formatted_text(F.col("segments"))))


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted text."""
    back = formatted.select("conv_id", "segments", "formatted",
                            read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("segments")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
