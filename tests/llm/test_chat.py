"""Tests for the template language and chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings, strategies

from postyard.llm.chat import (
    TAGGED_TURNS_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_tagged_turns,
)
from postyard.llm.template_compiler import (
    RenderBuffer,
    Turn,
    make_escaper,
    fold_constants,
    unescape,
)
from postyard.llm.template_syntax import (
    Constant,
    MessageLoop,
    Name,
    TemplateError,
    Write,
    parse,
)
from tests.llm.samples import collect_dicts, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_STRINGS = [
    "#",
    "###",
    "\\",
    "<turn>",
    "</turn>",
    "</tur",
    ": ",
    "\n",
    "😀",
    "### user: <turn>",
]


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def render(source: str, **constants) -> tuple[str, list[str]]:
    renderer = ChatTemplate(source, ("<s>",), constants).compile()
    buffer = RenderBuffer()
    for index, (role, text) in enumerate(
        [("user", " Hi "), ("bot", "<S>"), ("tool", "")]
    ):
        renderer(Turn(role, text, index, 3), buffer)
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.generated]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ message.role | capitalize }}{{ ',' if not loop.last }}", "User,Bot,Tool"),
        ("{{ '<s>' + message['content'] | trim | lower }}", "<s>hi<s><\\s><s>"),
        ("{{ loop.length - loop.index0 - 1 }}{{ 1 + loop.index % 2 }} ", "22 11 02 "),
        (
            "{% if loop.first %}a{% elif 'b' in message.role %}b{% else %}c{% endif %}",
            "abc",
        ),
        ('{{ message.content or "}}" }}', " Hi <S>}}"),
        (
            "{{ 'y' if loop.first or loop.last and message.content | length > 0 else 'n' }}",
            "ynn",
        ),
        ("  {#- nothing -#}  x {{- '\\n' -}}  ", "x\nx\nx\n"),
    ],
)
def test_renders_supported_syntax(body, expected):
    assert render(wrap_in_message_loop(body))[0] == expected


def test_marks_loss_spans_and_appends_generation_prompt():
    generation_block = "{% generation %}{{ message.content ~ end }}{% endgeneration %}"
    source = "[" + wrap_in_message_loop(
        "{% if message.role == 'bot' %}" + generation_block + "{% else %}.{% endif %}"
    )
    source += "]{% if add_generation_prompt %}bot:{% endif %}"
    assert render(source, end="<s>", add_generation_prompt=True) == (
        "[.<S><s>.]bot:",
        ["<S><s>"],
    )


def test_folds_constants_and_eliminates_dead_branches():
    body = "{% if 1 + 1 == n %}<{{ name | upper }}{% else %}no{% endif %}{{ '>' ~ message.role }}"
    folded = fold_constants(parse(wrap_in_message_loop(body)), {"n": 2, "name": "b"})
    assert folded == (
        MessageLoop((Write(Constant("<B>")), Write(Name("message.role")))),
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.__class__ }}"),
        wrap_in_message_loop("{{ ''.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ message.role | eval }}"),
        wrap_in_message_loop("{{ '%99999999999d' % 1 }}"),
        wrap_in_message_loop("{{ 'a' * 99999999999 }}"),
        wrap_in_message_loop("{% include 'file' %}"),
        wrap_in_message_loop("{% if true %}"),
        wrap_in_message_loop("{{ message.role"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        "{{ message.role }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_compile_rejects_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source).compile()


@given(strategies.lists(strategies.sampled_from(INJECTION_STRINGS)).map("".join))
@settings(deadline=None, database=None, derandomize=True)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = make_escaper(TAGGED_TURNS_TEMPLATE.control_strings)(text)
    assert unescape(escaped) == text
    assert not any(
        marker in escaped for marker in TAGGED_TURNS_TEMPLATE.control_strings
    )


def group_by_conversation(parts_df) -> dict:
    sorted_parts = collect_dicts(parts_df.orderBy("conv_id", "first_turn"))
    return {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_parts, itemgetter("conv_id"))
    }


@pytest.mark.parametrize("part_turns", [4, 512])
def test_turns_and_loss_spans_round_trip(spark, part_turns):
    rng = random.Random(3)
    roles = ["user", "assistant", "x: <turn>", None]
    rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(INJECTION_STRINGS, k=6)))
        for conv_id, num_turns in [(1, 1), (2, 150), (None, 3)]
        for turn in range(num_turns)
    ]
    rows += [(3, -1, "user", "long " * 100_000), (3, 0, "assistant", None)]
    rows += [
        *[(3, 5, "assistant", "again")] * 9,
        (3, 5, "user", "tie"),
        (3, None, "user", "last"),
    ]
    turns_df = table(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    conversations = group_by_conversation(
        format_conversations(turns_df, part_turns=part_turns)
    )
    assert conversations.keys() == {1, 2, 3, None}
    for conv_id, parts in conversations.items():
        expected = [
            (role or "", text or "") for key, _, role, text in rows if key == conv_id
        ]
        assert parse_tagged_turns("".join(part["text"] for part in parts)) == expected
        loss_texts = [
            p["text"][s["start"] : s["end"]] for p in parts for s in p["loss_spans"]
        ]
        assert list(map(unescape, loss_texts)) == [
            text for role, text in expected if role == "assistant"
        ]
        assert max(part["turns"] for part in parts) <= part_turns


def test_parts_concatenate_to_full_conversation(spark):
    turns_df = table(spark, [(1, turn) for turn in (0, 1, 2, 9, None)], TURN_SCHEMA)
    template = ChatTemplate(
        "<" + wrap_in_message_loop(" {{ loop.index }}/{{ loop.length }}") + ">"
    )
    parts = group_by_conversation(
        format_conversations(turns_df, template, part_turns=2)
    )[1]
    assert [part["text"] for part in parts] == ["< 1/5 2/5", " 3/5", " 4/5", " 5/5>"]
