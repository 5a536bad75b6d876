"""Format conversations as training text with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from postyard.llm.corpus import text_or_empty
from postyard.llm.template_compiler import (
    Renderer,
    RenderBuffer,
    Turn,
    compile_template,
    make_escaper,
    unescape,
)
from postyard.workers import map_rows

_FORMATTED_SCHEMA = """conv_id long, first_turn long, turns long, total_turns long, text string,
    loss_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template's source, the control strings to escape in messages, and its constants."""

    source: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, str | int | bool] = field(default_factory=dict)

    def compile(self) -> Renderer:
        """Compile the template into a turn renderer. Raise ``TemplateError`` if it is invalid."""
        return compile_template(
            self.source, self.constants, make_escaper(self.control_strings)
        )


# The loss mask covers only assistant content. ``parse_tagged_turns`` is the inverse.
TAGGED_TURNS_TEMPLATE = ChatTemplate(
    """
    {%- for message in messages -%}
        {{ '### ' ~ message.role ~ ': <turn>' }}
        {%- if message.role == trained_role -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ '</turn>\\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}### {{ trained_role }}: <turn>{% endif -%}
    """,
    control_strings=("###", "<turn>", "</turn>"),
    constants={"trained_role": "assistant", "add_generation_prompt": False},
)

_TAGGED_TURN_PATTERN = re.compile(r"### (.*?): <turn>(.*?)</turn>\n", re.DOTALL)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TURNS_TEMPLATE,
    part_turns: int = 512,
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` with a chat template.

    Returns ``conv_id``, the ``text`` and its ``loss_spans`` in code points. A conversation yields
    one row if its turns are numbered from 0 to below ``part_turns``. Otherwise it is split into
    chunks of at most that many ``turns``, rendered by separate tasks. Concatenating the chunks in
    ``first_turn`` order gives the text of all ``total_turns``.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("A part holds at least one turn.")
    render = template.compile()

    def render_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, first_turn, total, roles, texts in chunks:
            buffer = RenderBuffer()
            for index, (role, text) in enumerate(zip(roles, texts), start=first_turn):
                render(Turn(role, text, index, total), buffer)
            yield conv_id, first_turn, len(texts), total, "".join(
                buffer.pieces
            ), buffer.generated

    return map_rows(_chunk_turns(turns, part_turns), render_chunks, _FORMATTED_SCHEMA)


def parse_tagged_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``TAGGED_TURNS_TEMPLATE`` back into ``(role, text)`` turns."""
    return [
        (unescape(role), unescape(body))
        for role, body in _TAGGED_TURN_PATTERN.findall(text)
    ]


def _chunk_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group turns into bounded chunks with their conversation offsets. Text is shuffled once."""
    rows = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        floor(col("turn") / part_turns).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    partition_clause = "PARTITION BY conv_id"
    # Add one metadata row per block, with null text, holding its offset and the total turn count.
    block_offsets = (
        rows.groupBy("conv_id", "block")
        .count()
        .selectExpr(
            "conv_id",
            "block",
            f"sum(count) OVER ({partition_clause} ORDER BY block NULLS LAST) - count AS ahead",
            f"sum(count) OVER ({partition_clause}) AS total",
        )
    )
    running_window = f"""{partition_clause}, block
        ORDER BY total NULLS LAST, turn, role, text ROWS UNBOUNDED PRECEDING"""
    return (
        rows.unionByName(block_offsets, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (ahead, total)",
            f"count(text) OVER ({running_window}) - 1 AS place",
            f"max(ahead) OVER ({running_window}) AS ahead",
            f"max(total) OVER ({running_window}) AS total",
        )
        .where("place >= 0")
        .groupBy("conv_id", "block", expr(f"place DIV {part_turns}"))
        .agg(
            expr("min(ahead + place) AS first_turn"),
            F.max("total").alias("total"),
            expr("sort_array(collect_list(struct(place, role, text))) AS turns"),
        )
        .select("conv_id", "first_turn", "total", "turns.role", "turns.text")
    )
