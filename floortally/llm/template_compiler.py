"""Compile a chat template to Python closures, with constant folding.

A template must have exactly one top-level loop over the messages. Inside it, ``loop`` exposes ``index``,
``index0``, ``first``, ``last`` and ``length``. Iterations are independent, so any slice of a
conversation can be rendered on its own.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from floortally.llm.template_syntax import (
    Call,
    Assign,
    Block,
    IfStatement,
    Conditional,
    Constant,
    MessageLoop,
    GenerationBlock,
    Name,
    Output,
    Statement,
    TemplateError,
    Value,
    parse,
)

Functions = Mapping[str, Callable]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _safe_getitem(container: object, key: object) -> object:
    """Return an item of a dict, list, tuple or string, or None for a missing key or any other type."""
    if isinstance(container, dict):
        return container.get(key)
    is_sequence_index = isinstance(container, (str, list, tuple)) and isinstance(
        key, int
    )
    return (
        container[key]
        if is_sequence_index and -len(container) <= key < len(container)
        else None
    )


# Allowlist of the operators and filters available to templates. Filter names are prefixed with "|".
SANDBOX_FUNCTIONS: Functions = {
    "[]": _safe_getitem,
    "[,]": lambda *items: items,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "|capitalize": str.capitalize,
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": str.lower,
    "|replace": str.replace,
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": str.strip,
    "|upper": str.upper,
}


@dataclass
class RenderBuffer:
    """Accumulates rendered text and its generation spans, as code point offsets."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


RenderStep = Callable[[dict, RenderBuffer], None]


@dataclass(frozen=True)
class Template:
    """A compiled template, with closures for the parts before, inside and after the message loop."""

    head: RenderStep
    message_name: str
    message: RenderStep
    tail: RenderStep

    @classmethod
    def compile(
        cls,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Functions | None = None,
    ) -> "Template":
        """Compile ``source``, exposing only the messages, sandbox functions, ``constants`` and pure ``filters``."""
        functions = {
            **SANDBOX_FUNCTIONS,
            **{f"|{name}": function for name, function in (filters or {}).items()},
        }
        block = fold(parse(source), dict(constants or {}), functions)
        loop_indices = [
            index
            for index, statement in enumerate(block)
            if isinstance(statement, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over the messages, outside any other statement."
            )
        head = block[: loop_indices[0]]
        loop = block[loop_indices[0]]
        tail = block[loop_indices[0] + 1 :]
        # Assign constants up front: one that a branch overwrites must still be defined if the branch isn't taken.
        head = (
            *(
                Assign(name, Constant(value))
                for name, value in (constants or {}).items()
            ),
            *head,
        )
        names: set[str] = set()
        return cls(
            _compile_block(head, names, functions),
            loop.name,
            _compile_block(loop.body, names | {loop.name, "loop"}, functions),
            _compile_block(tail, names, functions),
        )

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> tuple[str, list]:
        """Return the text and generation spans for a slice at ``offset`` in a conversation of ``total`` messages."""
        total = offset + len(messages) if total is None else total
        scope, buffer = {}, RenderBuffer()
        self.head(scope, buffer if offset == 0 else RenderBuffer())
        for index, message in enumerate(messages, offset):
            loop = dict(
                index=index + 1,
                index0=index,
                first=index == 0,
                last=index == total - 1,
                length=total,
            )
            self.message({**scope, self.message_name: message, "loop": loop}, buffer)
        if offset + len(messages) == total:
            self.tail(scope, buffer)
        return "".join(buffer.pieces), buffer.spans


def fold(
    block: Block, constants: dict[str, object], functions: Functions = SANDBOX_FUNCTIONS
) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded: list[Statement] = []
    for statement in (
        node
        for original in block
        for node in _fold_statement(original, constants, functions)
    ):
        match folded[-1:], statement:
            case _, Output(Constant(None | "")):
                pass
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(_to_text(previous) + _to_text(current)))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(
    statement: Statement, constants: dict[str, object], functions: Functions
) -> Iterator[Statement]:
    match statement:
        case Output(value):
            yield Output(_fold_value(value, constants, functions))
        case Assign(name, value):
            value = _fold_value(value, constants, functions)
            constants.pop(name, None)
            if isinstance(value, Constant):
                constants[name] = value.value
            yield Assign(name, value)
        case GenerationBlock(body):
            yield GenerationBlock(fold(body, constants, functions))
        case MessageLoop(name, body):
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield MessageLoop(name, fold(body, loop_constants, functions))
        case IfStatement(test, then, otherwise):
            test = _fold_value(test, constants, functions)
            if isinstance(test, Constant):
                yield from fold(then if test.value else otherwise, constants, functions)
                return
            branch_scopes = dict(constants), dict(constants)
            yield IfStatement(
                test,
                fold(then, branch_scopes[0], functions),
                fold(otherwise, branch_scopes[1], functions),
            )
            for name in list(constants):
                if not all(
                    name in scope and scope[name] is constants[name]
                    for scope in branch_scopes
                ):
                    del constants[name]


def _fold_value(
    value: Value, constants: dict[str, object], functions: Functions
) -> Value:
    match value:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional(test, then, otherwise):
            test = _fold_value(test, constants, functions)
            if isinstance(test, Constant):
                return _fold_value(
                    then if test.value else otherwise, constants, functions
                )
            return Conditional(
                test,
                _fold_value(then, constants, functions),
                _fold_value(otherwise, constants, functions),
            )
        case Call(function, arguments):
            if function not in functions:
                raise TemplateError(f"There is no filter {function[1:]}.")
            arguments = tuple(
                _fold_value(argument, constants, functions) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(
                    functions[function](*(argument.value for argument in arguments))
                )
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"Can't apply {function}: {error}") from error
    return value


def _compile_block(block: Block, names: set[str], functions: Functions) -> RenderStep:
    steps = [_compile_statement(statement, names, functions) for statement in block]

    def render_block(scope: dict, buffer: RenderBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return steps[0] if len(steps) == 1 else render_block


def _compile_statement(
    statement: Statement, names: set[str], functions: Functions
) -> RenderStep:
    match statement:
        case Output(value):
            evaluate = _compile_value(value, names, functions)

            def render_output(scope: dict, buffer: RenderBuffer) -> None:
                buffer.pieces.append(text := _to_text(evaluate(scope)))
                buffer.length += len(text)

            return render_output
        case Assign(name, value):
            evaluate = _compile_value(value, names, functions)
            names.add(name)
            return lambda scope, buffer: scope.update({name: evaluate(scope)})
        case IfStatement(test, then, otherwise):
            condition = _compile_value(test, names, functions)
            if_true = _compile_block(then, names, functions)
            if_false = _compile_block(otherwise, names, functions)
            return lambda scope, buffer: (if_true if condition(scope) else if_false)(
                scope, buffer
            )
        case GenerationBlock(body):
            render_body = _compile_block(body, names, functions)

            def render_generation(scope: dict, buffer: RenderBuffer) -> None:
                start = buffer.length
                span_count = len(buffer.spans)
                render_body(scope, buffer)
                buffer.spans[span_count:] = [(start, buffer.length)]

            return render_generation
    raise TemplateError(
        "The loop over the messages can't stand inside another statement."
    )


def _compile_value(
    value: Value, names: set[str], functions: Functions
) -> Callable[[dict], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Conditional(test, then, otherwise):
            condition, if_true, if_false = (
                _compile_value(node, names, functions)
                for node in (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case Call(function, arguments):
            func = functions[function]
            compiled_args = [_compile_value(arg, names, functions) for arg in arguments]
            return lambda scope: func(*[arg(scope) for arg in compiled_args])
        case Name(name) if name in names:
            return lambda scope: scope.get(name)
    raise TemplateError(f"There is no value called {value.name}.")
