"""Formatting conversations for training, with a mask of what the model should learn to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketseg.llm.templates import compile_template

CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | role }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | text }}{% endgeneration %}"
    "{% else %}{{ message.text | text }}{% endif %}<|im_end|>\n{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PART_CHARS = 1_000_000


def escape(text: str) -> str:
    """Control strings begin with <|. Inside a text, one more backslash stands between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also has to stay on its line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Render each conversation's rows in the order of turn.

    Returns conv_id, part, text and learnt: a conversation's text is that of its parts in order, and
    learnt lists the [begin, end) characters of a part under the loss mask. Most conversations are
    one part; a longer one is cut between pieces of text near `part_chars` characters. Null roles
    and texts are empty. Rows that share a turn follow in the order of role and text; a null turn
    comes first. A conversation is rendered as its rows stream by, whatever its length.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template, {"role": escape_role, "text": escape})

        def parts() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), lambda r: r["conv_id"]):
                number, length, pieces, learnt = 0, 0, [], []
                for text, marked in compiled(messages=rows):
                    if length >= part_chars:
                        yield {"conv_id": conv_id, "part": number, "text": "".join(pieces), "learnt": learnt}
                        number, length, pieces, learnt = number + 1, 0, [], []
                    if marked:
                        learnt.append({"begin": length, "end": length + len(text)})
                    pieces.append(text)
                    length += len(text)
                yield {"conv_id": conv_id, "part": number, "text": "".join(pieces), "learnt": learnt}

        yield from _batched(parts(), out_schema)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    id_type = pa.string() if kind == "string" else pa.int64()
    out_schema = pa.schema([("conv_id", id_type), ("part", pa.int64()), ("text", pa.string()),
                            ("learnt", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])
    by_turn = (conversations.select(F.col("conv_id").cast("string" if kind == "string" else "bigint"), "turn",
                                    *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return by_turn.mapInArrow(render, f"conv_id {'string' if kind == 'string' else 'bigint'}, part bigint, text string, "
                                      "learnt array<struct<begin:bigint,end:bigint>>")


def _batched(rows: Iterator[dict], schema: pa.Schema, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row.get("text", ""))
        if size >= chars:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Take formatted conversations apart again and sum up what they hold.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all text under the mask), and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.string() if formatted.schema["conv_id"].dataType.simpleString() == "string" else pa.int64()),
                        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for conv_id, parts in groupby(_rows(batches), lambda r: r["conv_id"]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                rest = ""
                for part in parts:
                    chars += len(part["text"])
                    for span in part["learnt"]:
                        learnt = unescape(part["text"][span["begin"]:span["end"]])
                        loss_chars += len(learnt)
                        loss.update(learnt.encode())
                    rest, end = rest + part["text"], 0
                    for turn in _TURN.finditer(rest):
                        turns.update(f"{unescape_role(turn[1])}\n{unescape(turn[2])}\n".encode())
                        n_turns, end = n_turns + 1, turn.end()
                    rest = rest[end:]
                if rest:
                    raise ValueError(f"conversation {conv_id} ends within a turn")
                yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                       "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        yield from _batched(conversations(), schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(digest, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
                                      "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
