"""The visible lines of an HTML page, with SQL functions alone."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    expr,
    flatten,
    instr,
    lit,
    lower,
    lpad,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

# The HTML elements that start or end a line.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|html"
    "|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# A quoted value may hold '>'. No part of a tag holds '<', so a failed match never looks past the next one.
_ATTRIBUTES_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+>"""
_SCRIPT_STYLE_PATTERN = "|".join(
    rf"{name}{_TAG_NAME_END_PATTERN}.*?(?:</{name}{_TAG_NAME_END_PATTERN}[^>]*+>|\z)"
    for name in ("script", "style")
)
_BLOCK_BREAK_PATTERN = rf"<(?is:!--.*?(?:(?<=--)>|\z)|{_SCRIPT_STYLE_PATTERN}|/?(?:{_BLOCK_ELEMENTS}){_TAG_NAME_END_PATTERN}{_ATTRIBUTES_PATTERN})"
_OTHER_TAG_PATTERN = rf"<[!?/a-zA-Z]{_ATTRIBUTES_PATTERN}"
_WHITESPACE_CHARS = " \t\r"

_NAMED_ENTITIES = {**name2codepoint, "apos": ord("'")}
_ENTITY_PATTERN = r"\A(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z0-9]+);"


def extract_html_lines(html: Column) -> Column:
    """The lines of HTML, without scripts, styles, comments, tags and blank lines; null stays null.

    A line ends at a block element's tag, or at a line feed outside any tag. Tags and pages may be of any length.
    Numeric character references and those that HTML 4 names are decoded; others stay as they are.
    """

    def without_tags(piece: Column) -> Column:
        return when(
            piece.contains("<"), regexp_replace(piece, _OTHER_TAG_PATTERN, "")
        ).otherwise(piece)

    def as_lines(piece: Column) -> Column:
        return when(piece.contains("\n"), split(piece, "\n")).otherwise(array(piece))

    pieces = transform(
        transform(array_remove(split(html, _BLOCK_BREAK_PATTERN), ""), without_tags),
        _unescape_html,
    )
    return array_remove(transform(flatten(transform(pieces, as_lines)), trimmed), "")


def trimmed(line: Column) -> Column:
    """``line`` without blanks at its ends."""
    return btrim(line, lit(_WHITESPACE_CHARS))


def _unescape_html(text: Column) -> Column:
    def decoded(part: Column, place: Column) -> Column:
        name = substring_index(part, ";", 1)
        rest = substr(part, instr(part, ";") + 1)
        known = when(part.rlike(_ENTITY_PATTERN), concat(_decode_entity(name), rest))
        return when(place == 0, part).otherwise(coalesce(known, concat(lit("&"), part)))

    return when(
        text.contains("&"), array_join(transform(split(text, "&"), decoded), "")
    ).otherwise(text)


def _decode_entity(name: Column) -> Column:
    """The character that a reference such as ``amp``, ``#38`` or ``#x26`` stands for; null if none."""
    named = expr(
        f"map({', '.join(f'{key!r}, {point}' for key, point in _NAMED_ENTITIES.items())})"
    )
    point = (
        when(
            lower(name).startswith("#x"), conv(substr(name, lit(3)), 16, 10).cast("int")
        )
        .when(name.startswith("#"), substr(name, lit(2)).cast("int"))
        .otherwise(try_element_at(named, name))
    )
    is_character = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    return when(is_character, decode(unhex(lpad(F.hex(point), 8, "0")), "UTF-32"))
