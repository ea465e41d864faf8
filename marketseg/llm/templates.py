"""A small template language for chats, compiled to Python closures.

`{{ expression }}` inserts a value, `{% for name in list %}`, `{% if condition %}` with `{% else %}`
work as usual, and `{% generation %}` marks what a model learns to write. Expressions have names,
fields of messages, string literals, ==, !=, +, and, or, not, and filters after |. A template can
reach nothing but the values and filters it is given.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

# A syntax tree is made of tuples that begin with the node's kind.
Node = tuple
Piece = tuple[str, bool]  # text, and whether it is marked as generated
_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(==|!=|[+|.()])|([A-Za-z_]\w*))""")
_CLOSES = {"for": "endfor", "if": "endif", "generation": "endgeneration"}


class TemplateError(ValueError):
    """The template has a mistake."""


class _Expression:
    """Recursive descent over one expression, loosest operator first."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and (not wanted or self.tokens[0] in wanted) else None

    def parse(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while operator := self.take("==", "!="):
            node = (operator, node, self.joined())
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.value()
        while operator := self.take("|", "."):
            node = ("filter" if operator == "|" else "field", node, self.take() or "")
        return node

    def value(self) -> Node:
        token = self.take()
        if token == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return node
        if token and token[0] in "'\"":
            return ("text", token[1:-1])
        if not token or not token[0].isidentifier():
            raise TemplateError(f"a value is missing before {token!r}")
        return ("name", token)


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts = _TAG.split(source)

    def block(*ends: str) -> tuple[list[Node], str]:
        nodes: list[Node] = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("show", _Expression(part[2:-2]).parse()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, word
                if word not in _CLOSES:
                    raise TemplateError(f"unexpected {part}")
                inner, end = block(_CLOSES[word], *(["else"] if word == "if" else []))
                if word == "for":
                    name, _, values = rest.partition(" in ")
                    nodes.append(("for", name.strip(), _Expression(values).parse(), ("block", inner)))
                elif word == "if":
                    other = block("endif")[0] if end == "else" else []
                    nodes.append(("if", _Expression(rest).parse(), ("block", inner), ("block", other)))
                else:
                    nodes.append(("generation", ("block", inner)))
            elif part:
                nodes.append(("show", ("text", part)))
        if ends:
            raise TemplateError(f"{ends[0]} is missing")
        return nodes, ""

    return ("block", block()[0])


_OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(node: Any, filters: Mapping[str, Callable[[str], str]]) -> Any:
    """The tree with all that does not depend on the messages worked out."""
    if isinstance(node, list):
        merged: list[Node] = []
        for child in (fold(n, filters) for n in node):
            for part in child[1] if child[0] == "block" else [child]:
                if merged and part[0] == merged[-1][0] == "show" and part[1][0] == merged[-1][1][0] == "text":
                    merged[-1] = ("show", ("text", merged[-1][1][1] + part[1][1]))
                else:
                    merged.append(part)
        return merged
    if not isinstance(node, tuple):
        return node
    node = tuple(fold(part, filters) if isinstance(part, (tuple, list)) else part for part in node)
    constant = [part[0] == "text" for part in node[1:] if isinstance(part, tuple)]
    if node[0] in _OPERATORS and all(constant):
        return ("text", _OPERATORS[node[0]](node[1][1], node[2][1]))
    if node[0] == "not" and all(constant):
        return ("text", not node[1][1])
    if node[0] == "filter" and all(constant) and node[2] in filters:
        return ("text", filters[node[2]](node[1][1]))
    if node[0] == "if" and constant[0]:
        return node[2] if node[1][1] else node[3]
    return node


def _evaluator(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    kind, *parts = node
    if kind == "text":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope[parts[0]]
    inner = _evaluator(parts[0], filters)
    if kind == "field":
        return lambda scope: inner(scope)[parts[1]]
    if kind == "not":
        return lambda scope: not inner(scope)
    if kind == "filter":
        if parts[1] not in filters:
            raise TemplateError(f"there is no filter {parts[1]!r}")
        return lambda scope, apply=filters[parts[1]]: apply(inner(scope))
    other, operator = _evaluator(parts[1], filters), _OPERATORS[kind]
    return lambda scope: operator(inner(scope), other(scope))


def _renderer(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[dict, bool], Iterator[Piece]]:
    kind, *parts = node
    if kind == "block":
        steps = [_renderer(n, filters) for n in parts[0]]
        return lambda scope, marked: (piece for step in steps for piece in step(scope, marked))
    if kind == "generation":
        inner = _renderer(parts[0], filters)
        return lambda scope, marked: inner(scope, True)
    value = _evaluator(parts[1] if kind == "for" else parts[0], filters)
    if kind == "show":
        return lambda scope, marked: iter([(str(value(scope)), marked)])
    if kind == "if":
        yes, no = _renderer(parts[1], filters), _renderer(parts[2], filters)
        return lambda scope, marked: (yes if value(scope) else no)(scope, marked)
    body = _renderer(parts[2], filters)
    return lambda scope, marked: (piece for item in value(scope) for piece in body({**scope, parts[0]: item}, marked))


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[..., Iterator[Piece]]:
    """A function of the template's values that yields the rendered text piece by piece.

    A list may be an iterator; it is read as the output is taken, so a conversation of any length
    needs no more memory than one message.
    """
    render = _renderer(fold(parse(source), filters), filters)
    return lambda **values: render(values, False)

