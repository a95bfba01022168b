"""The sections of statement text, and the binding of each line to its section's header.

A line's first cell names its section. The section's first well-formed line is its header. Every
other line is a record, whose cells take their names from that header by position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.cells import (
    cell_value,
    first_cell,
    is_malformed,
    split_raw_cells,
    split_cells,
    strip_byte_order_mark,
    drop_trailing_nulls,
)
from eurotally.functions.text import is_one_of, literal
from eurotally.operators.grouping import SALT_COLUMN, with_salt, summarize
from eurotally.schemas import LINE_KEY

SECTION_KEY = ("statement_id", "section")

_BLOCK_KEY = [*SECTION_KEY, "block"]
_LINES_PER_BLOCK = 1024

# The cells of `text` at `places`. This generator yields one row; it is there because filters stop
# at it. Pushed below a projection, they would split the line anew for every mention of a field.
_FIELD_VALUES_EXPR = f"""explode(transform(
    array({split_raw_cells("text")}), cells -> transform(places, place -> {cell_value("get(cells, place)")})
)) AS field_values"""


def with_cells(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` by ``section``, ``cells`` and ``malformed``; a malformed line has neither."""
    others = [column for column in lines.columns if column != "line_text"]
    return (
        lines.selectExpr("*", f"{is_malformed('line_text')} AS malformed")
        .selectExpr("*", f"if(malformed, NULL, {split_cells('line_text')}) AS cells")
        .selectExpr(
            *others,
            "get(cells, 0) AS section",
            f"{drop_trailing_nulls('cells')} AS cells",
            "malformed",
        )
    )


@dataclass(frozen=True)
class StatementText:
    """Statements as rows of ``statement_id``, ``line_no`` and ``line_text``.

    Attributes:
        has_repeats: Whether a line may be there more than once. It then counts once.
        rewritten: A column whose text, where it has one, is read in place of ``line_text``.
    """

    lines: DataFrame
    has_repeats: bool = True
    rewritten: str | None = None

    @property
    def reading(self) -> str:
        """The expression for the ``text`` that is split into cells: the line less its byte-order mark."""
        original = strip_byte_order_mark("line_text")
        return f"coalesce({self.rewritten}, {original})" if self.rewritten else original

    def statements(self) -> DataFrame:
        """The id of every statement with a line."""
        return self.lines.select("statement_id").distinct()

    def sectioned(self, sections: Sequence[str] | None = None) -> DataFrame:
        """Each well-formed line of ``sections``, or of any, once, with its ``text`` and ``section``."""
        return self._in_sections(sections, distinct=self.has_repeats)

    def headers(self, sections: Sequence[str] | None = None) -> DataFrame:
        """``header_line_no`` and the cells, ``header``, of each section."""
        lines = self._in_sections(sections)
        return _parse_headers(
            summarize(lines, SECTION_KEY, "min(struct(line_no, text)) AS first_line")
        )

    def with_headers(
        self,
        sections: Sequence[str] | None,
        *columns: str,
        keep_malformed: bool = False,
    ) -> DataFrame:
        """Each record of ``sections`` once, with ``text``, ``section`` and ``columns`` computed from its ``header``.

        A malformed line belongs to no section. If kept, its ``section`` is null.

        The text is read and shuffled once, in blocks of neighbouring lines. Repeats fold before that
        shuffle, so no line is a hot key, and a header is joined to each block rather than each line.
        """
        blocks = self._blocks(sections, keep_malformed)
        headers = self._headers_of(blocks).selectExpr(
            *_BLOCK_KEY, "header_line_no", *columns
        )
        lines = blocks.join(headers, _BLOCK_KEY, "left").selectExpr(
            "* EXCEPT (block, lines)", "inline(lines)"
        )
        return lines.filter("NOT line_no <=> header_line_no").selectExpr(
            "* EXCEPT (section)",
            "nullif(section, '') AS section",
            f"{self.reading} AS text",
        )

    def records(self) -> DataFrame:
        """Every record with its header's ``field_names``, each name once, and its own ``field_values``."""
        is_field = (
            "place > 0 AND array_position(slice(header, 2, size(header)), name) = place"
        )
        bound = self.with_headers(
            None,
            f"filter(header, (name, place) -> {is_field}) AS field_names",
            f"array_compact(transform(header, (name, place) -> if({is_field}, place, NULL))) AS places",
        )
        return bound.selectExpr(*LINE_KEY, "section", "field_names", _FIELD_VALUES_EXPR)

    def fields(self, layout: FieldLayout, keep_malformed: bool = False) -> DataFrame:
        """The records of the layout's sections, with one text column per field."""
        return layout.extract(
            self.with_headers(
                layout.sections, layout.places(), keep_malformed=keep_malformed
            )
        )

    @property
    def _text_columns(self) -> list[str]:
        return ["line_text", self.rewritten] if self.rewritten else ["line_text"]

    def _blocks(
        self, sections: Sequence[str] | None, keep_malformed: bool
    ) -> DataFrame:
        """The distinct ``lines`` of each section and ``block`` of line numbers. Malformed lines are in section ''."""
        # The join implies a non-null id for the headers alone. With it on both sides, the two share the shuffle.
        lines = self._in_sections(sections, keep_malformed).filter(
            "statement_id IS NOT NULL AND line_no IS NOT NULL"
        )
        return summarize(
            lines,
            [
                "statement_id",
                "coalesce(section, '') AS section",
                f"line_no DIV {_LINES_PER_BLOCK} AS block",
            ],
            f"collect_set(struct(line_no, {', '.join(self._text_columns)})) AS lines",
        )

    def _headers_of(self, blocks: DataFrame) -> DataFrame:
        """The header of each block's section. A huge section is first reduced to one line per salt."""
        first_lines = with_salt(
            blocks.selectExpr(*_BLOCK_KEY, "inline(array(array_min(lines)))")
        )
        per_salt = summarize(
            first_lines,
            [*SECTION_KEY, SALT_COLUMN],
            f"min(if(section = '', NULL, struct(line_no, {self.reading} AS text))) AS first_line",
            "collect_list(block) AS blocks",
        )
        first = f"min(first_line) OVER (PARTITION BY {', '.join(SECTION_KEY)}) AS first_line"
        headers = _parse_headers(per_salt.selectExpr(*SECTION_KEY, "blocks", first))
        return headers.selectExpr("* EXCEPT (blocks)", "explode(blocks) AS block")

    def _in_sections(
        self,
        sections: Sequence[str] | None,
        keep_malformed: bool = False,
        distinct: bool = False,
    ) -> DataFrame:
        lines = self.lines.selectExpr(*LINE_KEY, *self._text_columns)
        read = (lines.distinct() if distinct else lines).selectExpr(
            "*", f"{self.reading} AS text"
        )
        name = first_cell("text")
        malformed = is_malformed("text")
        wanted = f"{name} != ''" if sections is None else is_one_of(name, sections)
        if keep_malformed:
            return read.filter(f"{wanted} OR {malformed}").selectExpr(
                "*", f"if({malformed}, NULL, {name}) AS section"
            )
        return read.filter(f"{wanted} AND NOT {malformed}").selectExpr(
            "*", f"{name} AS section"
        )


@dataclass(frozen=True)
class FieldLayout:
    """Which named fields to read into which columns: section -> column -> field name."""

    fields: Mapping[str, Mapping[str, str]]

    @property
    def sections(self) -> list[str]:
        """The sections that are read."""
        return list(self.fields)

    @property
    def columns(self) -> list[str]:
        """The columns of all sections together."""
        return list(
            dict.fromkeys(column for names in self.fields.values() for column in names)
        )

    def only(self, *columns: str) -> FieldLayout:
        """The same layout for fewer columns."""
        return FieldLayout(
            {
                section: {column: names[column] for column in columns}
                for section, names in self.fields.items()
            }
        )

    def field_names(self) -> str:
        """An expression for the name of each column's field in ``section``; null where it has none."""
        cases = (
            f"WHEN {literal(section)} THEN {self._names(section)}"
            for section in self.fields
        )
        return f"CASE section {' '.join(cases)} END"

    def places(self) -> str:
        """An expression that finds each column's field in ``header``, so that records need no search."""
        return f"transform({self.field_names()}, name -> int(array_position(header, name)) - 1) AS places"

    def extract(self, records: DataFrame) -> DataFrame:
        """Replace the ``text`` of records, and the ``places`` of their header, by the columns."""
        named = (
            f"get(field_values, {place}) AS {column}"
            for place, column in enumerate(self.columns)
        )
        return records.selectExpr("*", _FIELD_VALUES_EXPR).selectExpr(
            "* EXCEPT (text, places, field_values)", *named
        )

    def _names(self, section: str) -> str:
        names = self.fields[section]
        return f"array({', '.join(literal(names[column]) if column in names else 'NULL' for column in self.columns)})"


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    return first_lines.selectExpr(
        "* EXCEPT (first_line)",
        "first_line.line_no AS header_line_no",
        f"{split_cells('first_line.text')} AS header",
    )
