"""Compile chat templates by folding constants and converting the remaining AST to Python closures."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from postyard.llm.template_syntax import (
    Apply,
    Body,
    ConditionalExpression,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Statement,
    TemplateError,
    Write,
    parse,
)

# Allowlists of the operators, filters and turn variables available to a template.
_OPERATORS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "~": lambda left, right: f"{left}{right}",
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "|capitalize": str.capitalize,
    "|length": len,
    "|lower": str.lower,
    "|trim": str.strip,
    "|upper": str.upper,
}
_TEXT_OPERATORS = {"~", "|capitalize", "|lower", "|trim", "|upper"}
_TURN_ACCESSORS: dict[str, Callable] = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.text,
    "loop.index0": lambda turn: turn.index,
    "loop.index": lambda turn: turn.index + 1,
    "loop.length": lambda turn: turn.turns,
    "loop.first": lambda turn: turn.index == 0,
    "loop.last": lambda turn: turn.index == turn.turns - 1,
}


@dataclass(frozen=True, slots=True)
class Turn:
    """A message with its zero-based ``index`` and the number of ``turns`` in its conversation."""

    role: str
    text: str
    index: int
    turns: int


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the ``(start, end)`` code point spans of generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


Renderer = Callable[[Turn, RenderBuffer], None]


def compile_template(
    source: str, constants: Mapping[str, str | int | bool], escape: Callable[[str], str]
) -> Renderer:
    """Compile a template into a function that renders a single turn.

    A template has exactly one top-level message loop and accesses one message at a time, so turns
    can be rendered independently. Content before and after the loop is rendered with the first and
    last turn respectively. Literals and ``constants`` are written verbatim, while values derived
    from a message are passed through ``escape``.
    """
    body = fold_constants(parse(source), constants)
    loop_indices = [
        index
        for index, statement in enumerate(body)
        if isinstance(statement, MessageLoop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "A template needs exactly one loop over the messages at its top level."
        )
    prologue = If(Name("loop.first"), body[: loop_indices[0]], ())
    epilogue = If(Name("loop.last"), body[loop_indices[0] + 1 :], ())
    return _compile_body(
        (prologue, *body[loop_indices[0]].body, epilogue), escape, generating=False
    )


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings.

    It doubles each backslash and inserts one after the first character of each control string,
    including overlapping ones. The output contains no control strings; ``unescape`` reverses it.
    """
    if any(len(text) < 2 or "\\" in text for text in control_strings):
        raise TemplateError(
            "A control string needs two or more characters, and no backslash."
        )
    first_char_patterns = [
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
    ]
    pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore text escaped by a function from ``make_escaper``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold_constants(
    body: Body, constants: Mapping, variables: Collection[str] = ()
) -> Body:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Statement] = []
    for statement in body:
        for simplified in _fold_statement(statement, constants, variables):
            match folded[-1:], simplified:
                case _, Write(Constant("")):
                    pass
                case [Write(Constant(previous_text))], Write(Constant(text)):
                    folded[-1] = Write(Constant(previous_text + text))
                case _:
                    folded.append(simplified)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: Mapping, variables: Collection[str]
) -> Iterator[Statement]:
    match statement:
        case Write(value):
            yield from _split_into_writes(_fold_expression(value, constants, variables))
        case If(test, then, otherwise):
            test = _fold_expression(test, constants, variables)
            then, otherwise = (
                fold_constants(branch, constants, variables)
                for branch in (then, otherwise)
            )
            if isinstance(test, Constant):
                yield from then if test.value else otherwise
            else:
                yield If(test, then, otherwise)
        case Generation(body):
            yield Generation(fold_constants(body, constants, variables))
        case MessageLoop(body):
            yield MessageLoop(fold_constants(body, constants, _TURN_ACCESSORS))


def _split_into_writes(value: Expression) -> Body:
    """Split an expression into separate writes so that its literals are not escaped."""
    match value:
        case Constant(literal):
            return (Write(Constant(str(literal))),)
        case Apply("~", (left, right)):
            return _split_into_writes(left) + _split_into_writes(right)
        case ConditionalExpression(test, then, otherwise):
            return (If(test, _split_into_writes(then), _split_into_writes(otherwise)),)
    return (Write(value),)


def _fold_expression(
    value: Expression, constants: Mapping, variables: Collection[str]
) -> Expression:
    def fold_all(*expressions: Expression) -> tuple[Expression, ...]:
        return tuple(
            _fold_expression(expr, constants, variables) for expr in expressions
        )

    match value:
        case Name(name) if name not in variables:
            if name not in constants:
                raise TemplateError(f"{name!r} is not defined here.")
            return Constant(constants[name])
        case ConditionalExpression(test, then, otherwise):
            test, then, otherwise = fold_all(test, then, otherwise)
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return ConditionalExpression(test, then, otherwise)
        case Apply(name, operands):
            return _fold_operation(name, fold_all(*operands))
    return value


def _fold_operation(name: str, operands: tuple[Expression, ...]) -> Expression:
    if name not in _OPERATORS:
        raise TemplateError(f"There is no filter {name[1:]!r}.")
    if name == "+" and any(map(_is_text, operands)):
        name = "~"
    if not all(isinstance(operand, Constant) for operand in operands):
        return Apply(name, operands)
    try:
        return Constant(_OPERATORS[name](*(operand.value for operand in operands)))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"{name!r} cannot be applied to {operands}.") from error


def _is_text(value: Expression) -> bool:
    match value:
        case Apply(name, _):
            return name in _TEXT_OPERATORS
        case ConditionalExpression(_, then, otherwise):
            return _is_text(then) or _is_text(otherwise)
        case Name(name):
            return name.startswith("message.")
    return isinstance(value.value, str)


def _compile_body(
    body: Body, escape: Callable[[str], str], generating: bool
) -> Renderer:
    renderers = [
        _compile_statement(statement, escape, generating) for statement in body
    ]

    def render(turn: Turn, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, out)

    return renderers[0] if len(renderers) == 1 else render


def _compile_statement(
    statement: Statement, escape: Callable[[str], str], generating: bool
) -> Renderer:
    match statement:
        case Write(Constant(text)):
            return lambda turn, out: out.write(text)
        case Write(value):
            evaluate = _compile_expression(value)
            return lambda turn, out: out.write(escape(str(evaluate(turn))))
        case If(test, then, otherwise):
            predicate = _compile_expression(test)
            render_then, render_else = (
                _compile_body(branch, escape, generating)
                for branch in (then, otherwise)
            )
            return lambda turn, out: (render_then if predicate(turn) else render_else)(
                turn, out
            )
        case Generation(body) if not generating:
            render_body = _compile_body(body, escape, generating=True)

            def render_generation(turn: Turn, out: RenderBuffer) -> None:
                start = out.length
                render_body(turn, out)
                out.generated.append((start, out.length))

            return render_generation
    raise TemplateError("Loops and generation blocks cannot be nested.")


def _compile_expression(value: Expression) -> Callable[[Turn], object]:
    match value:
        case Name(name):
            return _TURN_ACCESSORS[name]
        case ConditionalExpression(test, then, otherwise):
            predicate, evaluate_then, evaluate_else = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda turn: (
                evaluate_then(turn) if predicate(turn) else evaluate_else(turn)
            )
        case Apply(name, operands):
            operator_fn = _OPERATORS[name]
            evaluators = [_compile_expression(operand) for operand in operands]
            return lambda turn: operator_fn(
                *[evaluate(turn) for evaluate in evaluators]
            )
    return lambda turn: value.value
