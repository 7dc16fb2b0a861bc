"""Conversations as training text, with the spans that the loss is computed on."""

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from floortally.llm.batches import make_arrow_udf, sanitize_text
from floortally.llm.template_compiler import Template
from floortally.operators.sequences import Ordering, with_running_sums
from floortally.workspace import staged

MAX_TURNS_PER_PART = 256

_TURN_SORT_COLUMNS = ("lacks_turn", "turn", "role", "content")
_TURN_BATCH_SIZE = 2048
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ControlStringEscaper:
    """Hides up to ten control strings reversibly: a backslash is doubled, and the i-th string becomes ``\\i``."""

    def __init__(self, control_strings: Sequence[str]):
        if len(control_strings) > 10 or not all(
            re.fullmatch(r"[^\\0-9][^\\]*", text) for text in control_strings
        ):
            raise ValueError(
                "There can be ten control strings, without backslashes or a leading digit."
            )
        self._codes = {"\\": "\\\\"} | {
            text: f"\\{place}" for place, text in enumerate(control_strings)
        }
        self._originals = {code: text for text, code in self._codes.items()}
        self._special = re.compile("|".join(map(re.escape, self._codes)))
        self._code = re.compile("|".join(map(re.escape, self._originals)))

    def escape(self, text: str) -> str:
        """The text without any control string."""
        return self._special.sub(lambda found: self._codes[found[0]], text)

    def unescape(self, text: str) -> str:
        """The inverse of :meth:`escape`."""
        return self._code.sub(lambda found: self._originals[found[0]], text)


@dataclass(frozen=True)
class ChatFormat:
    """A ``template`` over messages with a ``role`` and ``content``, whose filter ``escape`` hides its control strings.

    ``turn_pattern`` finds the escaped role and content of each turn in the output.
    """

    template: str
    control_strings: Sequence[str]
    turn_pattern: str
    constants: Mapping[str, object] = field(default_factory=dict)

    def compile(self) -> Template:
        """The template as closures."""
        return Template.compile(
            self.template,
            self.constants,
            {"escape": ControlStringEscaper(self.control_strings).escape},
        )


TAGGED_TURNS_FORMAT = ChatFormat(
    template="""
        {%- for message in messages -%}
            <turn>{{ message.role | escape }}<text>
            {%- if message.role in trained_roles -%}
                {% generation %}{{ message.content | escape }}{% endgeneration %}
            {%- else -%}
                {{ message.content | escape }}
            {%- endif -%}
            </turn>{{ "\\n" }}
        {%- endfor -%}
        {%- if add_generation_prompt %}<turn>{{ trained_roles[0] }}<text>{% endif -%}
    """,
    control_strings=("<turn>", "<text>", "</turn>"),
    turn_pattern=r"(?s)<turn>(.*?)<text>(.*?)</turn>\n",
    constants={"trained_roles": ["assistant"], "add_generation_prompt": False},
)


def format_conversations(
    turns: DataFrame,
    form: ChatFormat = TAGGED_TURNS_FORMAT,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans`` in code points.

    A conversation is one row that ``is_whole``. One with more than ``part_turns`` turns is instead
    rendered by many tasks, as rows whose texts join up in the order of their ``part``.

    A null role or text is empty. Turns without a number come last, equal numbers go by role and then
    text, and a repeated row is a further turn. Rows without a ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    template = form.compile()
    rows = turns.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("lacks_turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("content"),
    )
    lengths = staged(
        rows.groupBy("key")
        .agg(count("*").alias("total"))
        .where(col("total") > part_turns)
    )
    placed = rows.withColumns(
        {"is_whole": lit(True), "place": lit(1), "total": lit(None).cast("long")}
    )
    if not lengths.isEmpty():
        long = rows.join(lengths, "key").withColumns(
            {"is_whole": lit(False), "row": monotonically_increasing_id()}
        )
        long = with_running_sums(
            long, Ordering(["key"], [*_TURN_SORT_COLUMNS, "row"]), place=lit(1)
        )
        placed = placed.join(lengths, "key", "left_anti").unionByName(long.drop("row"))

    def render(parts: pa.Array) -> pa.Array:
        texts = [
            template.render(part, part[0]["place"] - 1, part[0]["total"])
            for part in parts.to_pylist()
        ]
        return pa.array(texts, _RENDERED_TYPE)

    result_type = "text string, loss_spans array<struct<start: long, end: long>>"
    rendered = make_arrow_udf(lambda: render, result_type, _TURN_BATCH_SIZE)("messages")
    messages = sort_array(collect_list(struct("place", *_TURN_SORT_COLUMNS, "total")))
    return (
        placed.groupBy(
            "key", floor((col("place") - 1) / part_turns).alias("part"), "is_whole"
        )
        .agg(messages.alias("messages"))
        .select("key.conv_id", "part", "is_whole", inline(array(rendered)))
    )


def audit_formatted(
    formatted: DataFrame, form: ChatFormat = TAGGED_TURNS_FORMAT
) -> DataFrame:
    """Read formatted conversations back into figures that show whether anything was lost or wrongly masked.

    Per ``conv_id``: ``n_turns``; ``turns_sha256`` of each turn's role and text, each ended by a line
    feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the mask; ``formatted_chars``.
    SHA-256 is sequential, so the parts of a long conversation stream through one task, one at a time.
    """
    unescape = ControlStringEscaper(form.control_strings).unescape
    find_turns = re.compile(form.turn_pattern).findall

    def digests(parts: Iterator[dict]) -> dict:
        turns = hashlib.sha256()
        loss = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            found = [
                f"{unescape(role)}\n{unescape(text)}\n"
                for role, text in find_turns(part["text"])
            ]
            masked = "".join(
                unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns.update("".join(found).encode())
            loss.update(masked.encode())
            n_turns += len(found)
            loss_chars += len(masked)
            formatted_chars += len(part["text"])
        return {
            "n_turns": n_turns,
            "turns_sha256": turns.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss.hexdigest(),
            "formatted_chars": formatted_chars,
        }

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        audited = (
            (conv_id, digests(own))
            for conv_id, own in groupby(parts, lambda part: part["conv_id"])
        )
        while some := dict(islice(audited, _TURN_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist([*some.values()]).add_column(
                0, "conv_id", pa.array([*some], id_type)
            )

    id_field = formatted.schema["conv_id"].dataType
    id_type = to_arrow_type(id_field)
    schema = f"conv_id {id_field.simpleString()}, {_DIGEST_SCHEMA}"
    in_parts = (
        formatted.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("is_whole")
        .mapInArrow(audit, schema)
        .union(in_parts.mapInArrow(audit, schema))
    )
