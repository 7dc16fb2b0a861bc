"""Extract tables, elements, links and text from HTML pages.

Pass a page through :func:`normalize_html` once; the other functions accept the result or any fragment of it.
Tag case and quote style are ignored, rows and cells need no closing tags, elements can nest to any
depth, and unclosed elements extend to the end of the page. The regexes use possessive quantifiers, so
they neither backtrack nor recurse on long pages.
"""

import json
from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from floortally.functions.text import ColumnOrName, as_column, from_code_point, strip

_NAME_END = r"(?![^\s/>])"
_QUOTED_VALUE = r"""(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?>[^>=]*(?:=\s*(?:{_QUOTED_VALUE}|[^\s>]*)[^>=]*)*+)"
_ANY_TAG = rf"<(?:/?[A-Za-z]{_ATTRIBUTES}|!)>"
_NON_RENDERED_MARKUP = rf"<(?:!--.*?(?:-->|\z)|[!?][^>]*+>?+|(script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\1\s*+>|\z))"
# Match text, and tags containing nothing that could be mistaken for another tag or a character reference.
_PLAIN_TAG = (
    rf"(?!(?:script|style){_NAME_END})/?[A-Za-z][^<>&=]*+"
    r"""(?:=\s*+(?:"[^"<&]*+"|'[^'<&]*+'|(?!["'])[^\s<>&]*+)[^<>&=]*+)*+>"""
)
_PLAIN_SEGMENT = rf"(?:[^<]++|<(?:{_PLAIN_TAG}|(?!/?[A-Za-z]|[!?])))++"

# Characters that would be parsed as markup. They stay escaped until the surrounding tags are stripped.
_ESCAPES = {"<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;", "&": "&amp;"}
_ENTITY = r"\A(?:#[0-9]++|#[xX][0-9a-fA-F]++|[A-Za-z][A-Za-z0-9]*+);?"
# Legacy entity names that are recognized without a semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Spark map lookups are linear scans, so the most common entities come first.
_NAMED_ENTITIES = {
    f"{name};": "" for name in ("nbsp", "amp", "quot", *name2codepoint)
} | html5
# HTML interprets numeric character references 128 to 159 as Windows-1252.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def normalize_html(body: ColumnOrName) -> Column:
    """Decode entities, blank out comments, scripts and styles, and escape any ``<`` inside a tag."""
    raw_segments = regexp_extract_all(
        body, lit(rf"(?is){_PLAIN_SEGMENT}|{_NON_RENDERED_MARKUP}|{_ANY_TAG}|<.*+"), 0
    )
    segments = split(array_join(transform(raw_segments, _normalize_segment), ""), "&")
    segments = transform(
        segments,
        lambda segment, index: struct(
            segment.alias("text"),
            when(index > 0, regexp_extract(segment, _ENTITY, 0)).alias("entity"),
        ),
    )
    segments = transform(
        segments,
        lambda segment: segment.withField(
            "meaning", _resolve_entity(segment["entity"])
        ),
    )
    return array_join(
        transform(transform(segments, _resolve_legacy_entity), _decode_segment), ""
    )


def truncate_at_closing_tag(body: ColumnOrName, tag: str) -> Column:
    """Truncate the raw page before its first closing ``tag``, for callers that don't need the rest."""
    return regexp_extract(
        body,
        rf"(?is)\A(?:[^<]++|{_NON_RENDERED_MARKUP}|(?!</{tag}{_NAME_END})(?:{_ANY_TAG}|<))*+",
        0,
    )


def tables(page: ColumnOrName) -> Column:
    """Extract all tables in document order. Within each, nested tables are flattened to their cell contents."""

    def extract_tables(tokens: Column) -> Column:
        def build_table(span: Column) -> Column:
            def render_token(token: Column) -> Column:
                is_in_current_table = (
                    token["depth"] + token["opens"].cast("int") == span["depth"] + 1
                )
                flattened = regexp_replace(
                    token["text"], f"(?i)</?t[rdh]{_NAME_END}{_ATTRIBUTES}>", "<!>"
                )
                return when(is_in_current_table, token["text"]).otherwise(flattened)

            token_count = coalesce(span["end"], size(tokens)) - span["place"]
            return array_join(
                transform(
                    F.slice(tokens, span["place"] + 1, token_count), render_token
                ),
                "",
            )

        return transform(_spans(tokens), build_table)

    return _bind_once(_tokenize_by_tag(page, "table"), extract_tables)


def rows(table: ColumnOrName) -> Column:
    """Extract the inner HTML of each row of a table returned by :func:`tables`."""
    return _extract_tag_contents(table, "tr")


def data_cells(row: ColumnOrName) -> Column:
    """Extract the inner HTML of a row's ``td`` cells, including hidden ones."""
    return _extract_all(
        row, f"{_opening_tag_pattern('td')}({_until_tag_pattern('t[dh]')})"
    )


def extract_all_cells(row: ColumnOrName) -> Column:
    """Extract the inner HTML of a row's ``th`` and ``td`` cells."""
    return _extract_tag_contents(row, "t[dh]")


def cell_texts(row: ColumnOrName) -> Column:
    """Extract the text of a row's ``th`` and ``td`` cells."""
    return transform(extract_all_cells(row), text)


def slice_from_first_tag(
    html: ColumnOrName,
    tag: str,
    *,
    css_class: str | None = None,
    attribute: str | None = None,
) -> Column:
    """Return the HTML from the first ``tag`` with the given class or attribute onward, or null."""
    condition = _until_attribute_pattern(attribute) if attribute else ""
    if css_class:
        class_pattern = f"(?-i:{css_class})"
        quoted_pattern = "|".join(
            rf"{quote}(?:[^{quote}]*?\s)?{class_pattern}[\s{quote}]" for quote in "\"'"
        )
        condition = rf"{_until_attribute_pattern('class')}\s*+=\s*+(?:{quoted_pattern}|{class_pattern}[\s>])"
    return get(
        _extract_all(html, f"(?s)({_opening_tag_pattern(tag, condition)}.*+)"), 0
    )


def extract_first_element(html: ColumnOrName, tag: str, **filters: str) -> Column:
    """Extract the inner HTML of the element matched by :func:`slice_from_first_tag`, or null."""

    def extract_content(tokens: Column) -> Column:
        # The element ends at the first closing tag where the opening and closing tag counts balance.
        closing_indexes = array_compact(
            transform(tokens, lambda token, index: when(token.startswith("</"), index))
        )
        end = get(
            F.filter(closing_indexes, lambda index, rank: index == 2 * rank + 1), 0
        )
        element_html = array_join(F.slice(tokens, 1, coalesce(end, size(tokens))), "")
        return regexp_replace(element_html, rf"\A{_ANY_TAG}", "")

    return _bind_once(
        _split_before_tag(slice_from_first_tag(html, tag, **filters), tag),
        extract_content,
    )


def is_unclosed(html: ColumnOrName, tag: str, index: int = 0) -> Column:
    """Check whether the page is truncated inside the ``tag`` element at zero-based ``index`` in document order."""
    is_open = get(
        transform(
            _spans(_tokenize_by_tag(html, tag)), lambda span: span["end"].isNull()
        ),
        index,
    )
    return is_open & ~as_column(html).rlike(f"(?i)</(?:body|html){_NAME_END}")


def extract_first_link(html: ColumnOrName) -> Column:
    """Extract the ``href`` of the first link, or null."""
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return _unescape(
        get(
            _extract_all(
                html, f"<a{_NAME_END}{_until_attribute_pattern('href')}{value_pattern}"
            ),
            0,
        )
    )


def strip_tags(html: ColumnOrName) -> Column:
    """Strip tags, preserving all whitespace."""
    return _unescape(regexp_replace(html, _ANY_TAG, ""))


def text(html: ColumnOrName) -> Column:
    """Strip tags and trim leading and trailing whitespace."""
    return strip(strip_tags(html))


def tight_text(html: ColumnOrName) -> Column:
    """Strip tags and trim each text fragment between them: ``8 <sup>th</sup>`` becomes ``8th``."""
    fragments = regexp_replace(html, _ANY_TAG, "<!>")
    return strip(_unescape(regexp_replace(fragments, r"(?U)\s*+<!>\s*+", "")))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _extract_all(html: ColumnOrName, pattern: str) -> Column:
    return regexp_extract_all(html, lit(f"(?i){pattern}"))


def _extract_tag_contents(html: ColumnOrName, tag: str) -> Column:
    return _extract_all(html, f"{_opening_tag_pattern(tag)}({_until_tag_pattern(tag)})")


def _opening_tag_pattern(tag: str, condition: str = "") -> str:
    lookahead = f"(?={condition})" if condition else ""
    return f"<{tag}{_NAME_END}{lookahead}{_ATTRIBUTES}>"


def _until_attribute_pattern(name: str) -> str:
    target_attribute = rf"[\s/]*+{name}(?![^\s/>=])"
    other_attribute = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+(?:{_QUOTED_VALUE}|[^\s>]*+))?+"
    return f"(?:(?!{target_attribute}){other_attribute})*+{target_attribute}"


def _until_tag_pattern(tag: str) -> str:
    """Build a regex that matches up to the next opening or closing ``tag``."""
    return f"[^<]*+(?:<(?!/?{tag}{_NAME_END})[^<]*+)*+"


def _split_before_tag(html: ColumnOrName, tag: str) -> Column:
    """Split the HTML into tokens, each running from an opening or closing ``tag`` up to the next one."""
    return _extract_all(html, f"(</?{tag}{_NAME_END}{_until_tag_pattern(tag)})")


def _tokenize_by_tag(html: ColumnOrName, tag: str) -> Column:
    """Split on ``tag`` into structs of index (``place``), opening-tag flag (``opens``), ``text`` and nesting ``depth``."""

    def build_token(segment: Column, index: Column) -> Column:
        return struct(
            index.alias("place"),
            (~segment.startswith("</")).alias("opens"),
            segment.alias("text"),
        )

    def with_depths(tokens: Column) -> Column:
        # Depth is opening tags minus closing tags so far, derived from a tag's rank within its type and its overall index.
        opening_tags = F.filter(tokens, lambda token: token["opens"])
        closing_tags = F.filter(tokens, lambda token: ~token["opens"])
        opening_tags = transform(
            opening_tags,
            lambda token, rank: token.withField("depth", 2 * rank - token["place"]),
        )
        closing_tags = transform(
            closing_tags,
            lambda token, rank: token.withField("depth", token["place"] - 2 * rank - 1),
        )
        return sort_array(concat(opening_tags, closing_tags))

    return _bind_once(transform(_split_before_tag(html, tag), build_token), with_depths)


def _spans(tokens: Column) -> Column:
    """Return each element's opening tag index (``place``), nesting ``depth`` and closing tag index (``end``)."""

    def pair_tags(tags_by_depth: Column) -> Column:
        def build_span(tag: Column, rank: Column) -> Column:
            next_tag = get(tags_by_depth, rank + 1)
            end = when(next_tag["depth"] == tag["depth"], next_tag["place"]).alias(
                "end"
            )
            return when(
                tag["opens"],
                struct(tag["place"].alias("place"), tag["depth"].alias("depth"), end),
            )

        return sort_array(array_compact(transform(tags_by_depth, build_span)))

    tags = transform(
        tokens,
        lambda tag: struct(
            *(tag[name].alias(name) for name in ("depth", "place", "opens"))
        ),
    )
    return _bind_once(sort_array(tags), pair_tags)


def _normalize_segment(stretch: Column) -> Column:
    # Inside a tag, an entity name without a semicolon is a character reference only if no letter, digit or "=" follows.
    tag_body = regexp_replace(
        substr(stretch, lit(2)),
        rf"&(?!#|\w++;|(?:{_LEGACY_ENTITY_NAMES})(?![^\W_]|=))",
        "&amp;",
    )
    return (
        when(~stretch.rlike(rf"(?i)\A<(?!{_PLAIN_TAG})(?:/?[a-z]|[!?])"), stretch)
        .when(
            stretch.rlike(rf"(?is)\A(?:{_NON_RENDERED_MARKUP}|(?!{_ANY_TAG}))"), "<!>"
        )
        .otherwise(concat(lit("<"), replace(tag_body, lit("<"), lit(_ESCAPES["<"]))))
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), key
    )


def _resolve_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"\A#([0-9]+)", 1)
    hexadecimal = conv(
        regexp_extract(entity, r"\A#[xX]0*([0-9a-fA-F]{1,6});?\z", 1), 16, 10
    )
    code_point = coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid_code_point = code_point.between(1, 0xD7FF) | code_point.between(
        0xE000, 0x10FFFF
    )
    character = translate(
        from_code_point(code_point),
        "".join(_WINDOWS_1252),
        "".join(_WINDOWS_1252.values()),
    )
    decoded_numeric = when(is_valid_code_point, character).otherwise(
        "\N{REPLACEMENT CHARACTER}"
    )
    return when(entity.startswith("#"), decoded_numeric).otherwise(
        _lookup(_NAMED_ENTITIES, entity)
    )


def _resolve_legacy_entity(segment: Column) -> Column:
    """Resolve an unknown entity by a legacy prefix that needs no semicolon: ``&ntildeoz`` becomes ``ñoz``."""
    prefix = regexp_extract(segment["entity"], rf"\A(?:{_LEGACY_ENTITY_NAMES})", 0)
    decoded = _lookup(
        {name: html5[name] for name in _LEGACY_ENTITY_NAMES.split("|")}, prefix
    )
    fallback = struct(
        segment["text"].alias("text"), prefix.alias("entity"), decoded.alias("meaning")
    )
    return when(segment["meaning"].isNull(), fallback).otherwise(segment)


def _decode_segment(segment: Column) -> Column:
    replacement = coalesce(_lookup(_ESCAPES, segment["meaning"]), segment["meaning"])
    return (
        when(segment["entity"].isNull(), segment["text"])
        .when(segment["meaning"].isNull(), concat(lit(_ESCAPES["&"]), segment["text"]))
        .otherwise(
            concat(replacement, substr(segment["text"], length(segment["entity"]) + 1))
        )
    )


def _unescape(value: Column) -> Column:
    for character, escape in _ESCAPES.items():
        value = replace(value, lit(escape), lit(character))
    return value
