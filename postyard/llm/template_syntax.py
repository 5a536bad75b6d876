"""AST and parser for chat templates, which use a small, restricted subset of Jinja syntax.

``{{ value }}`` outputs a value and ``{# note #}`` is a comment. The supported blocks are
``if``/``elif``/``else``, ``for message in messages`` and ``generation``, each closed by its ``end``
tag. A ``-`` inside a delimiter strips adjacent whitespace. Expressions support literals, names,
``a if b else c``, ``or``, ``and``, ``not``, comparisons, ``in``, ``~``, ``+``, ``-``, ``%`` and
``|`` filters. Calls and assignments are not supported, and a dotted name is parsed as a single
identifier, never as Python attribute access.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: str | int | bool


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    operator: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class ConditionalExpression:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class Generation:
    body: Body


@dataclass(frozen=True)
class MessageLoop:
    body: Body


Expression = Constant | Name | Apply | ConditionalExpression
Statement = Write | If | Generation | MessageLoop
Body = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_CONTENT_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_CONTENT_PATTERN}\}}\}}|\{{%{_TAG_CONTENT_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S")

# Infix operator precedence (higher binds tighter). Prefix "not" is between "and" and comparisons.
_NOT_PRECEDENCE = 3
_OPERATOR_PRECEDENCE = {"or": 1, "and": 2, "+": 5, "-": 5, "~": 6, "%": 7, "|": 8}
_OPERATOR_PRECEDENCE |= dict.fromkeys(["==", "!=", "<", "<=", ">", ">=", "in"], 4)


def parse(source: str) -> Body:
    """Parse a template into an AST."""
    return _parse_body(_tokenise(source), closers=())[0]


class _TokenStream:
    """The unconsumed tokens of a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source.strip()
        self._left = deque(_TOKEN_PATTERN.findall(source))

    def peek(self) -> str:
        return self._left[0] if self._left else ""

    def take(self) -> str:
        return self._left.popleft() if self._left else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and self.take() == token

    def expect(self, *tokens: str) -> None:
        """Consume the given tokens in order or raise. An empty string matches the end of the tag."""
        for token in tokens:
            if not self.accept(token):
                raise self.error(self.peek())

    def error(self, token: str) -> TemplateError:
        return TemplateError(
            f"Unexpected {token or 'end'!r} in the tag {self._source!r}."
        )


def _tokenise(source: str) -> deque[Write | _TokenStream]:
    segments = _TAG_PATTERN.split(source)
    items: deque[Write | _TokenStream] = deque()
    for previous_tag, text, tag in zip(
        ["", *segments[1::2]], segments[::2], [*segments[1::2], ""]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}.")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        items.append(Write(Constant(text.rstrip() if tag[2:3] == "-" else text)))
        tokens = _TokenStream(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            items.append(Write(_parse_full_expression(tokens)))
        elif tag.startswith("{%"):
            items.append(tokens)
    return items


def _parse_body(
    items: deque, closers: tuple[str, ...]
) -> tuple[Body, _TokenStream | None]:
    """Parse until a tag starts with one of ``closers``, and return the statements and that tag."""
    body = []
    while items:
        item = items.popleft()
        if isinstance(item, Write):
            body.append(item)
        elif item.peek() in closers:
            return tuple(body), item
        elif item.accept("if"):
            body.append(_parse_if(item, items))
        elif item.accept("for"):
            item.expect("message", "in", "messages", "")
            body.append(MessageLoop(_parse_block(items, "endfor")))
        else:
            item.expect("generation", "")
            body.append(Generation(_parse_block(items, "endgeneration")))
    if closers:
        raise TemplateError(f"The template lacks an {closers[-1]!r}.")
    return tuple(body), None


def _parse_block(items: deque, end_keyword: str) -> Body:
    body, closing_tag = _parse_body(items, (end_keyword,))
    closing_tag.expect(end_keyword, "")
    return body


def _parse_if(opening_tag: _TokenStream, items: deque) -> If:
    test = _parse_full_expression(opening_tag)
    then, closing_tag = _parse_body(items, ("elif", "else", "endif"))
    if closing_tag.accept("elif"):
        return If(test, then, (_parse_if(closing_tag, items),))
    has_else = closing_tag.take() == "else"
    closing_tag.expect("")
    return If(test, then, _parse_block(items, "endif") if has_else else ())


def _parse_full_expression(tokens: _TokenStream) -> Expression:
    value = _parse_expression(tokens)
    tokens.expect("")
    return value


def _parse_expression(tokens: _TokenStream) -> Expression:
    value = _parse_operation(tokens, 0)
    if not tokens.accept("if"):
        return value
    test = _parse_operation(tokens, 0)
    return ConditionalExpression(
        test,
        value,
        _parse_expression(tokens) if tokens.accept("else") else Constant(""),
    )


def _parse_operation(tokens: _TokenStream, parent_precedence: int) -> Expression:
    left = (
        Apply("not", (_parse_operation(tokens, _NOT_PRECEDENCE),))
        if tokens.accept("not")
        else _parse_operand(tokens)
    )
    while _OPERATOR_PRECEDENCE.get(tokens.peek(), 0) > parent_precedence:
        operator = tokens.take()
        if operator == "|":
            left = Apply(f"|{tokens.take()}", (left,))
            continue
        right = _parse_operation(tokens, _OPERATOR_PRECEDENCE[operator])
        if operator in ("and", "or"):
            left = (
                ConditionalExpression(left, right, left)
                if operator == "and"
                else ConditionalExpression(left, left, right)
            )
        else:
            left = Apply(operator, (left, right))
    return left


def _parse_operand(tokens: _TokenStream) -> Expression:
    token = tokens.take()
    if token == "(":
        inner = _parse_expression(tokens)
        tokens.expect(")")
        return inner
    if token in ("true", "false"):
        return Constant(token == "true")
    if token.isdecimal():
        return Constant(int(token))
    if re.fullmatch(_STRING_PATTERN, token):
        return Constant(ast.literal_eval(token))
    if not token.isidentifier():
        raise tokens.error(token)
    if tokens.accept("."):
        return Name(f"{token}.{tokens.take()}")
    if tokens.accept("["):
        field = tokens.take()[1:-1]
        tokens.expect("]")
        return Name(f"{token}.{field}")
    return Name(token)
