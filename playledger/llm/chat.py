"""Format chat records in any declared layout as training text with a loss mask.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. In message text, ``<|`` is escaped
by inserting a backslash between its two characters, or one more if any are already there. This
prevents control token injection, is reversible and leaves other backslashes unchanged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playledger.llm.chat_layouts import LAYOUTS, ChatLayout, LayoutIndex, Turn
from playledger.llm.documents import InputRows, text_or_empty
from playledger.llm.texts import map_chunks

START, END = "<|im_start|>", "<|im_end|>"

_CONTROL = re.compile(r"<(\\*\|)")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*\|)")

_OUTPUT_COLUMNS = {
    "fingerprint": "string",
    "layout": "string",
    "n_turns": "bigint",
    "formatted": "string",
    "loss_spans": "array<struct<start: int, end: int>>",
}


def format_chats(
    records: DataFrame,
    record_column: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
    loss_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Add each record's ``fingerprint``, ``layout``, ``n_turns`` and ``formatted`` text to its row.

    Records are JSON strings or structs, and layouts may vary by row. ``loss_spans`` holds the
    code point ranges in ``formatted`` that cover the message text of the ``loss_roles``.

    Null roles and texts are treated as empty. Records that are null, are invalid JSON or match no
    layout are kept with a null ``layout`` and no turns. Texts are not truncated, duplicate rows get
    identical results, and conflicting columns are overwritten. Empty input produces empty output.
    """
    input_rows = InputRows(records)
    layout_index = LayoutIndex(layouts)
    record = input_rows.column(record_column)
    if isinstance(input_rows.renamed.select(record).schema[0].dataType, StructType):
        record = F.to_json(record, {"ignoreNullFields": "false"})
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )
    arrow_type = to_arrow_type(StructType.fromDDL(result_schema))

    def format_record(text: str) -> tuple:
        try:
            parsed = json.loads(text)
            fingerprint, layout = layout_index.select(parsed)
        except (ValueError, RecursionError):
            return None, None, 0, "", []
        turns = layout.turns(parsed) if layout else []
        return (
            fingerprint,
            layout and layout.name,
            len(turns),
            *render_turns(turns, loss_roles),
        )

    def format_chunk(chunk: pa.StructArray) -> pa.Array:
        return pa.array(map(format_record, chunk.field("text").to_pylist()), arrow_type)

    chat = map_chunks(format_chunk, result_schema, text=text_or_empty(record))
    formatted_df = input_rows.renamed.withColumn("chat", chat)
    return input_rows.result(
        formatted_df, **{name: f"chat.{name}" for name in _OUTPUT_COLUMNS}
    )


def records_from_turns(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into conversation records.

    Conversations are split into parts by turn number so none has to fit in one task; concatenate
    the formatted texts in ``part`` order to reassemble them. Duplicates are kept, and ties are
    broken by role and text. Null turns sort first, and null ids are grouped like any other id.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    return (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id", part)
        .agg(F.struct(sorted_turns.alias("turns")).alias("record"))
    )


def render_turns(
    turns: Iterable[Turn], loss_roles: Collection[str]
) -> tuple[str, list[tuple]]:
    """Render turns as training text and return it with its loss spans."""
    rendered_turns, loss_spans, offset = [], [], 0
    for role, text in turns:
        header = f"{START}{quote(role)}\n"
        body = _CONTROL.sub(r"<\\\1", text)
        if role in loss_roles:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(f"{header}{body}{END}\n")
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), loss_spans


def parse_turns(formatted: str) -> list[Turn]:
    """Parse formatted text back into turns; the inverse of :func:`render_turns`."""
    turns = [
        turn.removesuffix(f"{END}\n").split("\n", 1)
        for turn in formatted.split(START)[1:]
    ]
    return [(unquote(role), unescape_control_tokens(body)) for role, body in turns]


def unescape_control_tokens(body: str) -> str:
    return _ESCAPED_CONTROL.sub(r"<\1", body)
