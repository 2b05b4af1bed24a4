"""Conversations as training text that parses back to exactly the turns it was made from.

The grammar: a conversation is any number of turns, a turn is

    <|im_start|> role <|im_sep|> text <|im_end|> newline

without the blanks. A text may hold control strings, or text that looks like an
escaped one. So every conversation is rendered, parsed again and compared with
its source, and what does not come back alike is escaped: a backslash goes in
after the first character of each control string, however many are there
already, and the parser takes one out.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that must not reach a tokenizer or a template from inside a text.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_ESCAPABLE = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escaped(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub("", text) if "\\" in text else text


def _has_control(text: str) -> bool:
    return any(c in text for c in CONTROL)


def parsed(text: str) -> list[tuple[str, str, int, int]]:
    """Turns of a rendered conversation: role, text, and where the text stands, from start to end."""
    turns, at = [], 0
    while at < len(text):
        middle = text.find(SEPARATOR, at)
        end = text.find(f"{END}\n", middle)
        if not text.startswith(START, at) or middle < 0 or end < 0:
            raise ValueError(f"no turn at character {at}")
        start = middle + len(SEPARATOR)
        turns.append((unescaped(text[at + len(START) : middle]), unescaped(text[start:end]), start, end))
        at = end + len(END) + 1
    return turns


def _comes_back(rendered: str, turns: list[tuple[str, str]]) -> bool:
    try:
        return [t[:2] for t in parsed(rendered)] == turns
    except ValueError:
        return False


def rendered(turns: list[tuple[str, str]]) -> str:
    """The turns (role and text) in the template, escaped only where they would not come back or hold a control string."""

    def one(role: str, text: str) -> str:
        return f"{START}{role}{SEPARATOR}{text}{END}\n"

    parts = []
    for role, text in turns:
        part = one(role, text)
        if _has_control(role) or _has_control(text) or not _comes_back(part, [(role, text)]):
            part = one(escaped(role), escaped(text))
        parts.append(part)
    whole = "".join(parts)
    if not _comes_back(whole, turns):
        raise ValueError("the conversation does not come back from its rendering")
    return whole


def _format(turns: pa.Array) -> pa.Array:
    out = []
    for conversation in turns.to_pylist():
        text = rendered([(t["role"] or "", t["text"] or "") for t in conversation])
        out.append({"formatted": text, "loss": [{"start": start, "end": end} for role, _, start, end in parsed(text) if role == "assistant"]})
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.array(out, pa.struct([("formatted", pa.string()), ("loss", spans)]))


def _parse(text: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    return pa.array([[{"role": role, "text": said} for role, said, _, _ in parsed(t)] for t in text.to_pylist()], kind)


def _under_mask(text: pa.Array, loss: pa.Array) -> pa.Array:
    rows = zip(text.to_pylist(), loss.to_pylist(), strict=True)
    return pa.array(["".join(unescaped(t[s["start"] : s["end"]]) for s in spans) for t, spans in rows], pa.string())


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `formatted` and `loss`, the spans of characters (start,
    end exclusive) that a model learns to write: the assistant's texts. Turns
    go by number; nulls first, equal numbers by role, then text. A null role
    or text is empty. Repeated rows stay as repeated turns. Rows with a null
    conv_id make one conversation. Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).alias("said"))
    made = F.arrow_udf(_format, "struct<formatted: string, loss: array<struct<start: long, end: long>>>")
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    return conversations.select("conv_id", made(F.col("turns")).alias("made")).select("conv_id", "made.formatted", "made.loss")


def parsed_turns(formatted: Column) -> Column:
    """Roles and texts of the turns, read back from formatted conversations."""
    return F.arrow_udf(_parse, "array<struct<role: string, text: string>>")(formatted)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.arrow_udf(_under_mask, "string")(formatted, loss)


def formatted_digest(turns: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted text reads back as."""
    made = format_conversations(turns).withColumns({"turns": parsed_turns(F.col("formatted")), "learnt": loss_text(F.col("formatted"), F.col("loss"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return made.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
