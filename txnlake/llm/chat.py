"""Format conversations with a compiled chat template, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.chat_template import compile_template

# One turn is <turn role>text</turn>.  Only these marks hold a bare "<" or ">": inside roles
# and texts they are written as entities, and so is the "&" that starts an entity.
TURN_TEMPLATE = (
    "{% for message in messages %}"
    "<turn {{ message.role | escape }}>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "</turn>\n"
    "{% endfor %}")
TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")

FORMATTED_SCHEMA = "formatted string, generated array<struct<start: long, end: long>>"


def escape(text: str | None) -> str:
    """Write the characters of control strings as entities; '' for NULL."""
    return (text or "").replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``generated``, the spans (code points, end
    exclusive) that the template marks for training.  Turns come in the order of ``turn``,
    then role, then text, so repeated turn numbers have a fixed order; NULL comes first and
    is rendered as empty.  A conversation is rendered as a whole, so it must fit in the
    memory of one task; different conversations never have to.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, spans = [], []
            for messages in batch.column("messages"):
                done = render(messages=messages.as_py())
                texts.append(done.text)
                spans.append([{"start": a, "end": b} for a, b in done.generated])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, kind)],
                                             names=["conv_id", "formatted", "generated"])

    grouped = (turns.groupBy("conv_id")
                    .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(work, f"conv_id {id_type}, {FORMATTED_SCHEMA}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {formatted[at:at + 40]!r}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def summarise_formatted(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the text alone: of all turns
    (role, newline, text, newline) and of what the marked spans hold."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted"), batch.column("generated"), strict=True):
                text = text.as_py()
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(work, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
