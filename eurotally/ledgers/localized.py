"""Parse statements with locale-specific labels, separators, number formats and date formats.

Lines are normalized to English, comma-separated text, and numbers and dates to the canonical
format. They then go through the standard parsing, validation and rejection logic.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from eurotally.functions.cells import is_malformed, join_cells, split_cells
from eurotally.functions.formats import (
    day_first_vote,
    decimal_comma_vote,
    normalize_number,
    normalize_sign,
    normalize_timestamp,
)
from eurotally.functions.text import with_pushdown_barrier, is_one_of, literal, matches
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import (
    NUMBER_FIELDS,
    ParsedStatements,
    ledger_layout,
    parse_fields,
)
from eurotally.operators.grouping import (
    SALT_COLUMN,
    replicate_aggregates_per_salt,
    with_salt,
)
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import LEDGER_SECTIONS, TRADES

SEPARATORS = (",", ";", "\t", "|")

# Trade flags, such as O, C and Ep, joined by semicolons.
_TRADE_FLAGS_PATTERN = "[A-Z][a-z]?(?:;[A-Z][a-z]?)++"

# German, French and Spanish names of sections, row types, fields and categories, keyed by English name.
GLOSSARY = {
    "Trades": ("Geschäfte", "Transaktionen", "Transactions", "Operaciones"),
    "Dividends": ("Ausschüttungen", "Dividenden", "Dividendes", "Dividendos"),
    "Withholding Tax": (
        "Steuerabzug",
        "Quellensteuer",
        "Retenue à la source",
        "Retención de impuestos",
    ),
    "871(m) Withholding": ("Abzug 871(m)", "Retenue 871(m)", "Retención 871(m)"),
    "Interest": ("Zinsen", "Intérêts", "Intereses"),
    "Header": ("Kopfzeile", "En-tête", "Encabezado"),
    "Data": ("Daten", "Données", "Datos"),
    "SubTotal": ("Zwischensumme", "Sous-total", "Subtotal"),
    "Total": ("Gesamt", "Summe"),
    "Total in EUR": ("Gesamt in EUR", "Summe in EUR"),
    "Asset Category": (
        "Anlageklasse",
        "Vermögenswertkategorie",
        "Catégorie d'actifs",
        "Categoría de activo",
    ),
    "Currency": ("Währung", "Devise", "Divisa"),
    "Symbol": ("Symbole", "Símbolo"),
    "Date/Time": ("Datum/Zeit", "Date/Heure", "Fecha/Hora"),
    "Quantity": ("Menge", "Quantité", "Cantidad"),
    "T. Price": ("Kurs", "Prix", "Precio"),
    "Comm/Fee": ("Gebühr", "Frais", "Comisión"),
    "Basis": ("Kostenbasis", "Coût de base", "Base de coste"),
    "Realized P/L": ("Realisierter G/V", "P/L réalisé", "PyG realizadas"),
    "Code": ("Código",),
    "Date": ("Datum", "Fecha"),
    "Description": ("Beschreibung", "Descripción"),
    "Amount": ("Betrag", "Montant", "Importe"),
    "Stocks": ("Aktien", "Actions", "Acciones"),
    "Equity and Index Options": (
        "Aktien- und Indexoptionen",
        "Options sur actions",
        "Opciones sobre acciones",
    ),
    "Futures": ("Terminkontrakte", "Contrats à terme", "Futuros"),
    "Options On Futures": (
        "Optionen auf Futures",
        "Optionen auf Terminkontrakte",
        "Futures-Optionen",
        "Options sur contrats à terme",
        "Opciones sobre futuros",
    ),
    "Equity Options": ("Aktienoptionen", "Optionen", "Opciones"),
    "CFDs": (
        "Differenzkontrakte",
        "Contrats sur la différence",
        "Contratos por diferencia",
    ),
    "Index CFDs": ("Index-CFDs", "CFD sur indices", "CFD sobre índices"),
    "Warrants": ("Optionsscheine", "Bons de souscription"),
    "Forex": ("Devisen", "Devises", "Divisas", "Fórex"),
    "Bonds": ("Anleihen", "Obligations", "Bonos"),
    "Funds": ("Fonds", "Fondos"),
}

# A known English category contains one of these words before any hyphen-separated suffix.
_KNOWN_CATEGORY_PATTERN = (
    r"(?s)[^-]*\b(?:Stocks?|Options|Futures|CFDs?|Warrants|Forex|Bonds|Funds)\b.*"
)
HAS_KNOWN_CATEGORY = matches("asset_category", _KNOWN_CATEGORY_PATTERN)


def parse_localized(
    text: StatementText,
    rates: DailyRates,
    glossary: Mapping[str, Sequence[str]] = GLOSSARY,
    **options,
) -> ParsedStatements:
    """Parse statements in any supported locale and CSV dialect, which may vary by statement.

    '1.234,5' and '25/03/2020' are unambiguous. Ambiguous values such as '1.234' and '04/03/2020' use
    the majority format of their statement's unambiguous values. If there are none, numbers default
    to the English format and dates are rejected. Categories are translated except for their suffix.
    In a section with a non-English name, a line whose category is still unknown is rejected, as it
    would otherwise be silently omitted from the tax form. Rejected lines keep their original text.
    """
    translated_text = replace(
        text, lines=_with_translated_lines(text, glossary), rewritten="english"
    )
    layout = ledger_layout()
    records = translated_text.with_headers(
        layout.sections, layout.places(), "size(header) AS width", keep_malformed=True
    )
    fields = layout.extract(
        _repair_split_trade_codes(records.drop("english"), layout.columns.index("code"))
    )
    translated_fields = fields.selectExpr(
        "* EXCEPT (asset_category)",
        f"{_translate_category(glossary)} AS asset_category",
    )
    is_non_english = "NOT " + matches("line_text", rf"(?s)\W*{TRADES}.*")
    has_unknown_category = f"{is_non_english} AND NOT {HAS_KNOWN_CATEGORY}"
    return parse_fields(
        _normalize_formats(translated_fields),
        rates,
        has_unknown_category=has_unknown_category,
        **options,
    )


def _translate_name(name: str, glossary: Mapping[str, Sequence[str]]) -> str:
    """Return a SQL expression that translates ``name`` to English, leaving names not in the glossary unchanged."""
    to_english = {
        localized: english
        for english, translations in glossary.items()
        for localized in translations
    }
    map_entries = ", ".join(
        f"{literal(localized)}, {literal(english)}"
        for localized, english in to_english.items()
    )
    return f"if({is_one_of(name, to_english)}, map({map_entries})[{name}], {name})"


def _translate_category(glossary: Mapping[str, Sequence[str]]) -> str:
    """Return a SQL expression that translates the category name before a hyphen-separated suffix.

    Names can contain hyphens themselves, so the longest is matched first.
    """
    names = sorted(
        (localized for translations in glossary.values() for localized in translations),
        key=len,
        reverse=True,
    )
    pattern = rf"\A(?:{'|'.join(map(re.escape, names))})(?= *-)"
    name = f"regexp_extract(asset_category, {literal(pattern)}, 0)"
    translated = f"concat({_translate_name('name', glossary)}, substr(asset_category, length(name) + 1))"
    return f"if(contains(asset_category, '-'), transform(array({name}), name -> {translated})[0], asset_category)"


def _with_translated_lines(
    text: StatementText, glossary: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add an ``english`` column: the comma-separated line with all cells found in the glossary translated.

    The first separator character in a line is taken as its separator, since section names contain
    none. The column is null for English records and malformed lines.
    """
    translated_cells = f"transform(cells, name -> {_translate_name('name', glossary)})"
    english_prefixes = (
        f"{section},{row_type}"
        for section in LEDGER_SECTIONS
        for row_type in ("Data", "SubTotal", "Total")
    )
    is_english = is_one_of("substring_index(text, ',', 2)", english_prefixes)
    first_separator = (
        f"regexp_extract(text, {literal('[' + ''.join(SEPARATORS) + ']')}, 0)"
    )
    when_clauses = " ".join(
        f"WHEN {literal(separator)} THEN if({is_malformed('text', separator)}, NULL, {split_cells('text', separator)})"
        for separator in SEPARATORS
    )
    return (
        text.lines.selectExpr(*LINE_KEY, "line_text", f"{text.reading} AS text")
        .selectExpr("*", f"if({is_english}, NULL, {first_separator}) AS separator")
        .selectExpr("*", f"CASE separator {when_clauses} END AS cells")
        .selectExpr(
            *LINE_KEY,
            "line_text",
            f"{with_pushdown_barrier(join_cells(translated_cells))} AS english",
        )
    )


def _repair_split_trade_codes(records: DataFrame, code_index: int) -> DataFrame:
    """Rejoin unquoted trade codes such as 'C;Ep' that were split in a semicolon-separated file.

    Compared with its header, an affected line has one extra cell per additional flag.
    """
    code_pos = f"places[{code_index}] + 1"
    num_extra = "size(cells) - width"
    code = f"array_join(slice(cells, {code_pos}, {num_extra} + 1), ';', '')"
    repaired_cells = f"concat(slice(cells, 1, {code_pos} - 1), array({code}), slice(cells, {code_pos} + {num_extra} + 1, width))"
    is_split = (
        f"{num_extra} > 0 AND {code_pos} > 0 AND {matches(code, _TRADE_FLAGS_PATTERN)}"
    )
    has_semicolons = matches("line_text", "(?s)[^,;]*+;.*")
    return records.selectExpr(
        "*", f"if({has_semicolons}, {split_cells('text')}, NULL) AS cells"
    ).selectExpr(
        "* EXCEPT (text, cells, width)",
        f"CASE WHEN cells IS NOT NULL AND {is_split} THEN {join_cells(repaired_cells)} ELSE text END AS text",
    )


def _normalize_formats(fields: DataFrame) -> DataFrame:
    """Normalize numbers and dates, inferring ambiguous formats from each statement's unambiguous values."""
    other_columns = [
        column
        for column in fields.columns
        if column not in (*NUMBER_FIELDS, "booked_at")
    ]
    signed_numbers = f"transform(array({', '.join(NUMBER_FIELDS)}), number -> {normalize_sign('number')}) AS numbers"
    records = stage_to_parquet(
        with_salt(fields.selectExpr(*other_columns, "booked_at", signed_numbers)),
        "localized-records",
    )
    format_votes = replicate_aggregates_per_salt(
        records,
        ["statement_id"],
        "sum",
        comma_votes=f"aggregate(numbers, 0, (votes, number) -> votes + {decimal_comma_vote('number')})",
        day_votes=day_first_vote("booked_at"),
    )
    normalized_numbers = (
        f"transform(numbers, number -> {normalize_number('number', 'comma_votes')})"
    )
    normalized = records.join(format_votes, ["statement_id", SALT_COLUMN]).selectExpr(
        *other_columns,
        f"{normalize_timestamp('booked_at', 'day_votes')} AS booked_at",
        f"{with_pushdown_barrier(normalized_numbers)} AS plain_numbers",
    )
    number_exprs = (
        f"plain_numbers[{index}] AS {name}" for index, name in enumerate(NUMBER_FIELDS)
    )
    return normalized.selectExpr(*other_columns, "booked_at", *number_exprs)
