"""A small sandboxed template language for chat formats, compiled to Python closures.

A template mixes text with ``{{ expression }}`` and ``{% statement %}``:

* ``{% for name in expression %} ... {% endfor %}`` sets ``loop.index``, ``loop.first`` and
  ``loop.last``;
* ``{% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}``;
* ``{% set name = expression %}``;
* ``{% generation %} ... {% endgeneration %}`` marks what a model is trained to produce.

Expressions know names, string and integer literals, ``true``, ``false``, ``none``, the
fields of mappings (``message.role``, ``message['role']``), ``+``, ``==``, ``!=``, ``not``,
``and``, ``or``, brackets, and ``value | filter``.  A template reaches nothing but the
values and filters it is given: there are no calls, no imports and no attributes of Python
objects.  ``{%-`` and ``-%}`` (also with braces) drop the white space beside them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)"""
                    r"""|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|.()\[\]=]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template is not valid, or names something it was not given."""


# --- syntax tree: expressions -------------------------------------------------------------


@dataclass(frozen=True)
class Literal:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Item:
    of: Any
    key: Any


@dataclass(frozen=True)
class Operation:
    sign: str
    parts: tuple


@dataclass(frozen=True)
class Filter:
    name: str
    of: Any


# --- syntax tree: statements --------------------------------------------------------------


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Set:
    name: str
    value: Any


@dataclass(frozen=True)
class For:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class If:
    branches: tuple  # of (condition, body)


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Rendered:
    """Output of a template: its text, and the marked spans in code points."""

    text: str
    generated: list[tuple[int, int]]


@dataclass
class State:
    """What a rendering has written and named so far."""

    names: dict[str, Any]
    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Expressions:
    """Parser of one expression, by descending through the levels of precedence."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:at + 10]!r} in {self.source!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.tokens.append(("end", ""))

    def take(self, *values: str) -> str | None:
        if self.tokens[0][0] in ("name", "sign") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} expected before {self.tokens[0][1]!r} in {self.source!r}")

    def identifier(self) -> str:
        kind, value = self.tokens.pop(0)
        if kind != "name":
            raise TemplateError(f"a name expected, not {value!r}, in {self.source!r}")
        return value

    def end(self) -> None:
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")

    def whole(self) -> Any:
        found = self.either()
        self.end()
        return found

    def either(self) -> Any:
        left = self.both()
        while self.take("or"):
            left = Operation("or", (left, self.both()))
        return left

    def both(self) -> Any:
        left = self.negation()
        while self.take("and"):
            left = Operation("and", (left, self.negation()))
        return left

    def negation(self) -> Any:
        return Operation("not", (self.negation(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Any:
        left = self.total()
        while sign := self.take("==", "!="):
            left = Operation(sign, (left, self.total()))
        return left

    def total(self) -> Any:
        left = self.filtered()
        while self.take("+"):
            left = Operation("+", (left, self.filtered()))
        return left

    def filtered(self) -> Any:
        value = self.single()
        while self.take("|"):
            value = Filter(self.identifier(), value)
        return value

    def single(self) -> Any:
        kind, token = self.tokens.pop(0)
        if kind == "text":
            value = Literal(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        elif kind == "number":
            value = Literal(int(token))
        elif kind == "name":
            value = Literal(CONSTANTS[token]) if token in CONSTANTS else Name(token)
        elif token == "(":
            value = self.either()
            self.need(")")
        else:
            raise TemplateError(f"unexpected {token or 'end'!r} in {self.source!r}")
        while sign := self.take(".", "["):
            if sign == ".":
                value = Item(value, Literal(self.identifier()))
            else:
                value = Item(value, self.either())
                self.need("]")
        return value


def parse(source: str) -> tuple:
    """The statements of a template."""
    pieces = TAGS.split(source)
    for i in range(1, len(pieces), 2):
        if pieces[i][2] == "-":
            pieces[i - 1] = pieces[i - 1].rstrip()
        if pieces[i][-3] == "-":
            pieces[i + 1] = pieces[i + 1].lstrip()
    position = 0

    def block(*ends: str) -> tuple[tuple, str, Expressions | None]:
        nonlocal position
        body: list = []
        while position < len(pieces):
            piece, is_tag = pieces[position], position % 2
            position += 1
            if not is_tag:
                if "{{" in piece or "{%" in piece:
                    raise TemplateError(f"a tag is not closed in {piece!r}")
                body.append(Output(Literal(piece)))
                continue
            inner = Expressions(piece[2:-2].strip("-"))
            if piece.startswith("{{"):
                body.append(Output(inner.whole()))
                continue
            word = inner.identifier()
            if word in ends:
                return tuple(body), word, inner
            body.append(statement(word, inner))
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(body), "", None

    def statement(word: str, inner: Expressions) -> Any:
        if word == "set":
            name = inner.identifier()
            inner.need("=")
            return Set(name, inner.whole())
        if word == "for":
            name = inner.identifier()
            inner.need("in")
            over = inner.whole()
            return For(name, over, block("endfor")[0])
        if word == "generation":
            inner.end()
            return Generation(block("endgeneration")[0])
        if word == "if":
            branches, condition = [], inner.whole()
            while True:
                body, end, rest = block("elif", "else", "endif")
                branches.append((condition, body))
                if end == "endif":
                    return If(tuple(branches))
                if end == "else":
                    return If((*branches, (Literal(True), block("endif")[0])))
                condition = rest.whole()
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def text_of(value: Any) -> str:
    """What an output statement writes; nothing for ``none``."""
    return "" if value is None else str(value)


def truth(value: Any) -> bool:
    return bool(value)


OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else text_of(a) + text_of(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "not": lambda a: not truth(a),
}


def fold(node: Any, filters: Mapping[str, Callable[[Any], Any]]) -> Any:
    """Replace what does not depend on the data by its value, drop branches that are never
    taken, and join neighbouring literal outputs."""
    if isinstance(node, tuple):
        out: list = []
        for part in (fold(p, filters) for p in node):
            if isinstance(part, tuple):
                parts = list(part)
            else:
                parts = [part]
            for p in parts:
                both = out and isinstance(p, Output) and isinstance(out[-1], Output)
                if both and isinstance(p.value, Literal) and isinstance(out[-1].value, Literal):
                    out[-1] = Output(Literal(text_of(out[-1].value.value) + text_of(p.value.value)))
                else:
                    out.append(p)
        return tuple(out)
    if isinstance(node, Operation):
        parts = tuple(fold(p, filters) for p in node.parts)
        if node.sign in ("and", "or"):
            if isinstance(parts[0], Literal):
                return parts[1] if truth(parts[0].value) == (node.sign == "and") else parts[0]
        elif all(isinstance(p, Literal) for p in parts):
            return Literal(OPERATIONS[node.sign](*[p.value for p in parts]))
        return Operation(node.sign, parts)
    if isinstance(node, Filter):
        if node.name not in filters:
            raise TemplateError(f"unknown filter {node.name!r}")
        of = fold(node.of, filters)
        return Literal(filters[node.name](of.value)) if isinstance(of, Literal) else Filter(node.name, of)
    if isinstance(node, Item):
        return Item(fold(node.of, filters), fold(node.key, filters))
    if isinstance(node, Output):
        return Output(fold(node.value, filters))
    if isinstance(node, Set):
        return Set(node.name, fold(node.value, filters))
    if isinstance(node, For):
        return For(node.name, fold(node.over, filters), fold(node.body, filters))
    if isinstance(node, Generation):
        return Generation(fold(node.body, filters))
    if isinstance(node, If):
        branches = []
        for condition, body in node.branches:
            condition = fold(condition, filters)
            if isinstance(condition, Literal) and not truth(condition.value):
                continue
            branches.append((condition, fold(body, filters)))
            if isinstance(condition, Literal):
                break
        if branches and isinstance(branches[0][0], Literal):
            return branches[0][1]
        return If(tuple(branches))
    return node


def value_closure(node: Any, filters: Mapping[str, Callable[[Any], Any]]) -> Callable[[dict], Any]:
    """A function from the template's names to the value of an expression."""
    if isinstance(node, Literal):
        constant = node.value
        return lambda names: constant
    if isinstance(node, Name):
        def look_up(names: dict, name: str = node.name) -> Any:
            if name not in names:
                raise TemplateError(f"{name!r} has no value")
            return names[name]

        return look_up
    if isinstance(node, Item):
        of, key = value_closure(node.of, filters), value_closure(node.key, filters)

        def item(names: dict) -> Any:
            values = of(names)
            if not isinstance(values, dict):
                raise TemplateError(f"only mappings have fields, not {type(values).__name__}")
            return values.get(key(names))

        return item
    if isinstance(node, Filter):
        apply, of = filters[node.name], value_closure(node.of, filters)
        return lambda names: apply(of(names))
    parts = [value_closure(p, filters) for p in node.parts]
    if node.sign == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if node.sign == "or":
        return lambda names: parts[0](names) or parts[1](names)
    operation = OPERATIONS[node.sign]
    return lambda names: operation(*[p(names) for p in parts])


def statement_closure(node: Any, filters: Mapping[str, Callable[[Any], Any]]) -> Callable[[State], None]:
    """A function that carries out a statement, or each of a tuple of statements."""
    if isinstance(node, tuple):
        steps = [statement_closure(part, filters) for part in node]

        def run(state: State) -> None:
            for step in steps:
                step(state)

        return run
    if isinstance(node, Output):
        if isinstance(node.value, Literal):
            constant = text_of(node.value.value)
            return lambda state: state.write(constant)
        value = value_closure(node.value, filters)
        return lambda state: state.write(text_of(value(state.names)))
    if isinstance(node, Set):
        value = value_closure(node.value, filters)
        return lambda state: state.names.__setitem__(node.name, value(state.names))
    if isinstance(node, Generation):
        body = statement_closure(node.body, filters)

        def generate(state: State) -> None:
            start = state.length
            body(state)
            state.generated.append((start, state.length))

        return generate
    if isinstance(node, For):
        over, body = value_closure(node.over, filters), statement_closure(node.body, filters)

        def repeat(state: State) -> None:
            items, outer = over(state.names), dict(state.names)
            if not isinstance(items, (list, tuple)):
                raise TemplateError(f"cannot go through {type(items).__name__}")
            for i, value in enumerate(items):
                loop = {"index": i + 1, "first": i == 0, "last": i == len(items) - 1}
                state.names |= {node.name: value, "loop": loop}
                body(state)
            state.names = outer

        return repeat
    branches = [(value_closure(c, filters), statement_closure(b, filters)) for c, b in node.branches]

    def choose(state: State) -> None:
        for condition, body in branches:
            if truth(condition(state.names)):
                return body(state)

    return choose


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]] | None = None) -> Callable[..., Rendered]:
    """Compile a template once; the result takes the template's values by name."""
    filters = filters or {}
    run = statement_closure(fold(parse(source), filters), filters)

    def render(**names: Any) -> Rendered:
        state = State(dict(names))
        run(state)
        return Rendered("".join(state.parts), state.generated)

    return render
