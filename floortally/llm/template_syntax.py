"""AST and parser for chat templates, a sandboxed subset of Jinja.

* Statements: ``{{ value }}``, ``{% if %}`` with ``elif`` and ``else``, ``{% set name = value %}``,
  ``{% for name in messages %}``, ``{% generation %}`` and ``{# comments #}``. A ``-`` inside a
  delimiter strips the adjacent whitespace.
* Expressions: strings, integers, ``true``, ``false``, ``none``, lists, names, ``a.key`` and ``a[key]``,
  ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or``, ``a if test else b`` and ``a | filter(b)``.

The grammar does not allow function calls or Python attribute access.
"""

import re
from ast import literal_eval
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or references something outside the sandbox."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator or a filter with its arguments."""

    function: str
    arguments: tuple["Value", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Value"
    then: "Value"
    otherwise: "Value"


Value = Constant | Name | Call | Conditional


@dataclass(frozen=True)
class Output:
    value: Value


@dataclass(frozen=True)
class Assign:
    name: str
    value: Value


@dataclass(frozen=True)
class IfStatement:
    test: Value
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class MessageLoop:
    name: str
    body: "Block"


@dataclass(frozen=True)
class GenerationBlock:
    """Marks text that the model is trained to generate."""

    body: "Block"


Statement = Output | Assign | IfStatement | MessageLoop | GenerationBlock
Block = tuple[Statement, ...]

_OPEN_DELIMITER = re.compile(r"(\{[{%#])(-?)")
_TOKEN = re.compile(
    r"""\s*(-?[}%]\}|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[=!<>]=|\S)""", re.DOTALL
)
_COMMENT_END = re.compile(r"-#\}\s*|#\}")
_WHITESPACE = re.compile(r"\s*")
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
# Operator precedence; higher values bind more tightly.
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    "+": 6,
    "-": 6,
    "~": 7,
    "%": 8,
    "|": 9,
    ".": 10,
    "[": 10,
}
_PRECEDENCE |= dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not"), 5)
_END_OF_TEMPLATE = "the end of the template"


def parse(source: str) -> Block:
    """Parse a template into an abstract syntax tree."""
    return _Parser(source).block(until=(_END_OF_TEMPLATE,))[0]


def _tokenize(source: str) -> Iterator[str | Output]:
    """Yield literal text as ``Output`` nodes, and delimiters and their contents as string tokens."""
    pos = 0
    while opening := _OPEN_DELIMITER.search(source, pos):
        text = source[pos : opening.start()]
        yield Output(Constant(text.rstrip() if opening[2] else text))
        pos = opening.end()
        if opening[1] == "{#":
            if not (closing := _COMMENT_END.search(source, pos)):
                raise TemplateError("A comment is never closed.")
            pos = closing.end()
            continue
        yield opening[1]
        while (token := _TOKEN.match(source, pos)) and token[1].lstrip("-") not in (
            "}}",
            "%}",
        ):
            yield token[1]
            pos = token.end()
        if not token:
            raise TemplateError(f"{opening[1]} is never closed.")
        yield token[1].lstrip("-")
        pos = (
            _WHITESPACE.match(source, token.end()).end()
            if token[1].startswith("-")
            else token.end()
        )
    yield from (Output(Constant(source[pos:])), "{%", _END_OF_TEMPLATE)


class _Parser:
    def __init__(self, source: str):
        self._ahead = list(_tokenize(source))[::-1]

    def block(self, until: tuple[str, ...]) -> tuple[Block, str]:
        """Parse up to a keyword in ``until``, returning the statements and the terminating keyword."""
        statements = []
        while True:
            token = self._ahead.pop()
            if isinstance(token, Output):
                statements.append(token)
            elif token == "{{":
                statements.append(Output(self._value_before("}}")))
            elif (keyword := self._ahead.pop()) in until:
                return tuple(statements), keyword
            else:
                statements.append(self._statement(keyword))

    def _statement(self, keyword: str) -> Statement:
        if keyword == "if":
            test = self._value_before("%}")
            then, terminator = self.block(until=("elif", "else", "endif"))
            if terminator == "elif":
                return IfStatement(test, then, (self._statement("if"),))
            self._expect("%}")
            return IfStatement(
                test, then, self._body("endif") if terminator == "else" else ()
            )
        if keyword == "set":
            name = self._name()
            self._expect("=")
            return Assign(name, self._value_before("%}"))
        if keyword == "for":
            name = self._name()
            self._expect("in", "messages", "%}")
            return MessageLoop(name, self._body("endfor"))
        if keyword == "generation":
            self._expect("%}")
            return GenerationBlock(self._body("endgeneration"))
        raise TemplateError(f"Did not expect {keyword}.")

    def _body(self, terminator: str) -> Block:
        body, _ = self.block(until=(terminator,))
        self._expect("%}")
        return body

    def _value_before(self, terminator: str) -> Value:
        value = self._value()
        self._expect(terminator)
        return value

    def _values_before(self, terminator: str) -> tuple[Value, ...]:
        values = []
        while not self._accept(terminator):
            if values:
                self._expect(",")
            values.append(self._value())
        return tuple(values)

    def _value(self, precedence: int = 0) -> Value:
        """Parse the longest expression whose operators bind more tightly than ``precedence``."""
        value = self._operand()
        while _PRECEDENCE.get(self._ahead[-1], 0) > precedence:
            value = self._operation(value, self._ahead.pop())
        return value

    def _operand(self) -> Value:
        if self._accept("("):
            return self._value_before(")")
        if self._accept("["):
            return Call("[,]", self._values_before("]"))
        if self._accept("not"):
            return Call("not", (self._value(_PRECEDENCE["and"]),))
        if self._accept("-"):
            return Call("-", (Constant(0), self._value(_PRECEDENCE["|"])))
        if re.fullmatch(r"""(?s)0|[1-9][0-9]*|['"].+""", self._ahead[-1]):
            return Constant(
                literal_eval(
                    self._ahead.pop().replace("\r", r"\r").replace("\n", r"\n")
                )
            )
        name = self._name()
        return (
            Constant(_KEYWORD_LITERALS[name.lower()])
            if name.lower() in _KEYWORD_LITERALS
            else Name(name)
        )

    def _operation(self, left: Value, operator: str) -> Value:
        if operator == ".":
            return Call("[]", (left, Constant(self._name())))
        if operator == "[":
            return Call("[]", (left, self._value_before("]")))
        if operator == "|":
            return Call(
                f"|{self._name()}",
                (left, *(self._values_before(")") if self._accept("(") else ())),
            )
        if operator == "not":
            self._expect("in")
            return Call("not", (self._operation(left, "in"),))
        right = self._value(_PRECEDENCE[operator])
        if operator == "if":
            return Conditional(
                right, left, self._value() if self._accept("else") else Constant(None)
            )
        if operator in ("and", "or"):
            return (
                Conditional(left, right, left)
                if operator == "and"
                else Conditional(left, left, right)
            )
        return Call(operator, (left, right))

    def _name(self) -> str:
        name = self._ahead.pop()
        if not name.isidentifier():
            raise TemplateError(f"Expected a name, not {name}.")
        return name

    def _accept(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._ahead.pop())

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"Expected {token}, not {self._ahead[-1]}.")
