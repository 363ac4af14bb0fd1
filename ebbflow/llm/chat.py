"""Turn chat records of many layouts into one template with a loss mask.

A record's layout is told by a fingerprint: the hash of its nested field
paths. It selects a declarative mapping to canonical turns (role, text).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that chat templates give a meaning to. Inside a role or text each is
#: broken by a backslash after its first character.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """Field paths as ``field_paths`` writes them, and SQL over the variant ``record`` for the turns."""
    paths: str
    turns: str


def _pick(path: str, role: str, text: str) -> str:
    """Turns from an array of objects; other names for the usual roles are put right."""
    return (f"transform(variant_get(record, '$.{path}', 'array<struct<{role}:string,{text}:string>>'), "
            f"t -> named_struct('role', coalesce(try_element_at(map('human', 'user', 'gpt', 'assistant'), t.`{role}`), "
            f"t.`{role}`), 'text', t.`{text}`))")


def _said(role: str, *fields: str) -> str:
    texts = ", ".join(f"nullif(variant_get(record, '$.{f}', 'string'), '')" for f in fields)
    return f"named_struct('role', '{role}', 'text', concat_ws('\\n', {texts}))"


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content: *, role: *>>>", _pick("messages", "role", "content")),
    Layout("OBJECT<messages: ARRAY<*>>", f"cast(array() AS {TURNS})"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from: *, value: *>>>", _pick("conversations", "from", "value")),
    Layout("OBJECT<completion: *, prompt: *>", f"array({_said('user', 'prompt')}, {_said('assistant', 'completion')})"),
    Layout("OBJECT<prompt: *, response: *>", f"array({_said('user', 'prompt')}, {_said('assistant', 'response')})"),
    Layout("OBJECT<instruction: *, output: *>", f"array({_said('user', 'instruction')}, {_said('assistant', 'output')})"),
    Layout("OBJECT<input: *, instruction: *, output: *>",
           f"array({_said('user', 'instruction', 'input')}, {_said('assistant', 'output')})"),
)


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, with * for any scalar."""
    return F.regexp_replace(F.schema_of_variant(record), r"(^|: |ARRAY<)[A-Z]+(\([0-9, ]+\))?(?=[,>]|$)", "$1*")


def _escaped(text: Column) -> Column:
    starts = "|".join(rf"\Q{c[0]}\E(?=\Q{c[1:]}\E)" for c in CONTROLS)
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"(\\|{starts})", r"$1\\")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format chat ``records`` (conv_id, record as a variant).

    Returns conv_id, fingerprint (of the record's field paths), formatted, and
    loss_mask: start and length, in code points of formatted, of each
    assistant text. Null roles and texts count as empty. A record of a layout
    that is not listed, or a null record, keeps its row with nulls for both.
    """
    fingerprint = F.xxhash64(field_paths(F.col("record")))
    turns = F.coalesce(*(F.when(fingerprint == F.xxhash64(F.lit(layout.paths)), F.expr(layout.turns)) for layout in layouts))
    written = F.transform("turns", lambda t: F.struct(
        t["role"].eqNullSafe(F.lit("assistant")).alias("learned"),
        F.concat(F.lit(TURN), _escaped(t["role"]), F.lit(TEXT)).alias("head"), _escaped(t["text"]).alias("text")))

    def place(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        span = F.struct(start.alias("start"), (end - start).alias("length"))
        return F.struct((end + len(END)).alias("at"),
                        F.when(turn["learned"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (records.select("conv_id", fingerprint.alias("fingerprint"), turns.alias("turns"))
            .withColumn("turns", written)
            .select("conv_id", "fingerprint",
                    F.when(F.col("turns").isNotNull(), F.array_join(F.transform(
                        "turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")).alias("formatted"),
                    F.aggregate("turns", none, place)["spans"].alias("loss_mask")))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted chat holds."""
    pattern = F.lit(rf"(?s)\Q{TURN}\E(.*?)\Q{TEXT}\E(.*?)\Q{END}\E")
    roles, texts = (F.regexp_extract_all(formatted, pattern, F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(_unescaped(role).alias("role"), _unescaped(text).alias("text")))


def text_under(formatted: Column, mask: Column) -> Column:
    """All text that the loss mask covers, unescaped, without anything between."""
    return F.array_join(F.transform(mask, lambda s: _unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def records_of_turns(turns: DataFrame) -> DataFrame:
    """One record a conversation from rows of (conv_id, turn, role, text), in order of turn.

    Repeated rows are turns too; equal turn numbers go by role, then text.
    """
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    messages = F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("content")))
    return listed.select("conv_id", F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what formatted chats hold, read back from their text and mask."""
    loss = text_under(F.col("formatted"), F.col("loss_mask"))
    return (chats.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
