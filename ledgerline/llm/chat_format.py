"""Chat records of any known layout as canonical turns, and turns as training text.

Datasets disagree on how they store a chat: prompt and completion, instruction
with optional input, or a list of messages.  The nested field paths that a
record fills are hashed to a fingerprint, and the fingerprint selects a
declarative mapping to turns of a role and a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgerline.llm.text import whole

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def turn(role: Column | str, text: Column) -> Column:
    """A canonical turn; a missing role or text is empty."""
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(whole(role).alias("role"), whole(text).alias("text"))


def _stated(*turns: tuple[str, str]) -> Callable[[], Column]:
    """Turns from single columns, those without a value left out."""
    return lambda: F.filter(
        F.array(*(F.when(F.col(c).isNotNull(), turn(role, F.col(c))) for role, c in turns)), lambda t: t.isNotNull()
    )


def _from_list(items: str, role: str, text: str, roles: dict[str, str]) -> Callable[[], Column]:
    """Turns from a list of messages, with the dataset's role names translated."""

    def renamed(value: Column) -> Column:
        out = value
        for theirs, ours in roles.items():
            out = F.when(value == theirs, F.lit(ours)).otherwise(out)
        return out

    return lambda: F.transform(items, lambda m: turn(renamed(m[role]), m[text]))


def _instruction() -> Column:
    request = F.concat_ws("\n\n", "instruction", "input")
    asked = F.when(F.col("instruction").isNotNull() | F.col("input").isNotNull(), turn("user", request))
    said = F.when(F.col("output").isNotNull(), turn("assistant", F.col("output")))
    system = F.when(F.col("system").isNotNull(), turn("system", F.col("system")))
    return F.filter(F.array(system, asked, said), lambda t: t.isNotNull())


@dataclass(frozen=True)
class Layout:
    """Field paths that a layout fills, those it may leave empty, and its mapping."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[], Column] = field(compare=False)
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        for n in range(len(self.optional) + 1):
            for more in combinations(self.optional, n):
                yield tuple(sorted((*self.paths, *more)))


LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), _from_list("messages", "role", "content", {})),
    Layout(
        "conversations",
        ("conversations[].from", "conversations[].value"),
        _from_list("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    ),
    Layout("prompt", ("prompt",), _stated(("user", "prompt"), ("assistant", "completion")), ("completion",)),
    Layout("instruction", ("instruction",), _instruction, ("input", "output", "system")),
)


def field_paths(kind: DataType, at: str = "") -> Iterator[str]:
    """The paths of all text fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        for f in kind.fields:
            yield from field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{at}[]")
    elif isinstance(kind, StringType):
        yield at


def canonical_turns(records: DataFrame, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per record: its id, ``layout``, ``fingerprint`` and ``turns``.

    Records of different layouts may share a table; the fields that a record
    leaves null do not count.  Fields no layout knows, or of another type, are
    ignored.  A record that fits no layout (all fields null, say) keeps its row with a null
    layout and no turns.  Ids may repeat or be null.
    """
    known = {p for layout in layouts for p in (*layout.paths, *layout.optional)}
    present = sorted(known & set(field_paths(records.schema)))
    columns = sorted({p.split("[]")[0] for p in known})
    usable = {p.split("[]")[0] for p in present}
    wide = records.select(
        F.col(id_col).alias("record_id"),
        *(F.col(c) if c in usable else F.lit(None).cast("string").alias(c) for c in columns),
    )
    filled = F.concat_ws("\n", *(F.when(F.col(p.split("[]")[0]).isNotNull(), F.lit(p)) for p in present))
    wide = wide.withColumn("fingerprint", F.xxhash64(filled))
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if set(layout.paths) <= set(present):
            prints = [F.xxhash64(F.lit("\n".join(paths))) for paths in layout.path_sets()]
            fits = F.col("fingerprint").isin(*prints)
            name = F.when(fits, F.lit(layout.name)).otherwise(name)
            turns = F.when(fits, layout.turns()).otherwise(turns)
    return wide.select(
        F.col("record_id").alias(id_col), name.alias("layout"), "fingerprint", turns.alias("turns")
    )


def messages_of(turn_rows: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str) -> DataFrame:
    """One record per conversation in the messages layout, from one row per turn.

    Turns are ordered by ``order_col``, then role and text; repeated rows stay.
    A conversation is one training example, so its turns meet in one row.
    """
    item = F.struct(
        F.col(order_col).alias("at"), whole(F.col(role_col)).alias("role"), whole(F.col(text_col)).alias("content")
    )
    return (
        turn_rows.groupBy(F.col(id_col).alias("conversation"))
        .agg(F.sort_array(F.collect_list(item)).alias("items"))
        .select(
            F.col("conversation").alias(id_col),
            F.transform("items", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias(
                "messages"
            ),
        )
    )


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: line feeds and percent signs are percent-encoded."""
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_of(line: Column) -> Column:
    return unescaped(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def with_training_text(chats: DataFrame) -> DataFrame:
    """Add ``segments`` (text and whether it counts for the loss) and ``formatted``.

    The segments joined together are the formatted text; only what an assistant
    says counts for the loss.  No turns give an empty text.
    """

    def pieces(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), _role_line(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")),
        )

    return chats.withColumn("segments", F.flatten(F.transform("turns", pieces))).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they went in."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p.startswith(TURN_START))

    def parsed(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            _role_of(F.replace(head, F.lit(TURN_START), F.lit(""))).alias("role"),
            unescaped(F.substr(piece, F.char_length(head) + 2)).alias("text"),
        )

    return F.transform(pieces, parsed)


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def training_chats(records: DataFrame, id_col: str) -> DataFrame:
    """Records of any known layout with their turns, segments and formatted text."""
    return with_training_text(canonical_turns(records, id_col))
