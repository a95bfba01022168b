"""Small input tables that cover every kind of dirty data the jobs must handle.

All content, including the corrupted text, is synthetic. The data is skewed: statement 1 holds a third of
the rows. Line numbers cross block and span boundaries, exceed 32 bits and can be negative.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

from eurotally.functions.cells import BYTE_ORDER_MARK
from eurotally.schemas import LEG_COLUMNS
from eurotally.vocabulary import CASH_SECTIONS, PAYOUT_FIELDS, TRADE_FIELDS
from tests.support.tables import write_tables

STATEMENT_IDS = range(1, 41)
FIRST_DAY = date(2019, 12, 20)

# Each pool is a pair of (typical values, edge cases).
CATEGORIES = (
    [
        "Stocks",
        "Stocks",
        "Stocks - Lent",
        "Equity Options",
        "Equity Options",
        "Options On Futures",
        "Futures",
        "CFDs",
    ],
    [
        None,
        "A-B-C",
        "-Stock",
        "Index CFDs",
        "stocks",
        'Stocks, "ä" \\ ',
        "Stock\U0001f600",
        "Stock～",
        "X - Options",
    ],
)
CURRENCIES = (["EUR", "USD", "USD", "GBP"], [None, "usd", "USD ", "CNH", "ISK"])
CODES = (
    ["O", "O", "O;P", "C", "C;Ep", "A;C"],
    [None, "Ca", "c", "Cé", "C_", "C٣", "C;O", "C ", "C; Ep", "Ep"],
)
STOCK_SYMBOLS = (["AAA", "AAA", "BBB"], [None, "aaa", "Ünï", "AAA "])
OPTION_SYMBOLS = (
    ["SAP 17JAN20 9 P", "SAP 17JAN20 8 P", "AAA 21FEB20 5 C", "FREQ 21FEB20 5 C"],
    [None, "AAA", " X"],
)
DESCRIPTIONS = (
    [
        "AAA(US01) Dividend",
        "AAA(US01) Dividend",
        "BBB (DE02) Dividend (Ordinary)",
        "CCCn(123) In lieu",
        "OLD3(BMG4) x",
    ],
    [
        None,
        "",
        "AAA",
        "AAA()",
        "AAA(US 01",
        "(US01)",
        "A A(ÜS٣1)",
        "AAA)x(GB(1))",
        'RING1(FR5) "a", b',
        "Cn (de9)",
    ],
)
QUANTITIES = (
    ["1", "-1", "2", "-2", "1", "-1", "0.5"],
    [None, "0", "-0.333333", "1000", "-1.000001"],
)
PRICES = (
    ["10", "12.5", "0.05", "101.015"],
    [None, "0", "0.000001", "-3", "123456.654321"],
)
FEES = (["-1", "-1.25", "0"], [None, "0.4", "-0.000001"])
AMOUNTS = (
    ["10", "-10", "10", "-10", "2.675", "-1.015", "7500"],
    [None, "0", "0.005", "-98765432.123456"],
)
EDGE_CASE_NUMBERS = [
    *(
        "1,000",
        "-12,345.678",
        "+7",
        "0.1234565",
        "-0.1234565",
        "0000000000001",
        "0." + "3" * 60,
        "",
    ),
    *(
        "1,00",
        "1.",
        ".5",
        "1e3",
        "NaN",
        " 1",
        "1\n",
        "(5)",
        "−5",
        "٣",
        "12345678901234",
        "12,345,678,901,234",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2020-01-05",
        "2020-01-05 23:59:59",
        "1500-01-01",
        "9999-12-31",
        "2030-01-01",
        "",
    ),
    *(
        "2019-02-29",
        "2020-1-5",
        "05.01.2020",
        "2020-01-05, 24:00:00",
        "2020-01-05T10:00:00",
        "0000-01-01",
        "2020-01-05 ",
    ),
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        ",,,",
        '""',
        BYTE_ORDER_MARK,
        "Trades",
        ",Data,x",
        " Trades,Data",
        "Notes,Data," + 'long ""q"" ' * 3000,
    ),
    *(
        'Trades,Data,"cut',
        'Notes,a"b',
        '"Dividends"x,1',
        'Notes,"a" ,b',
        'Notes,Data,"' + 'long ""q"", ' * 3000 + '"',
    ),
    *(
        "Notes" + ",x" * 260,
        'Notes,"",""""," ",',
        "Notes,a\rb",
        "Geschäfte,Header,Währung",
        "a/b=c,Header,a/b=c,x,x",
    ),
]


class EdgeCaseGenerator:
    """Generates reproducible random rows for each input table from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, folder: Path) -> str:
        legs = self.trade_legs()
        return write_tables(
            folder,
            statement_lines=self.delivered(self.statement_lines()),
            statement_files=self.statement_files(),
            trade_legs=self.delivered(legs),
            cash_entries=self.delivered(self.cash_entries()),
            trade_corrections=self.delivered(self.trade_corrections(legs)),
            statements=self.statements(),
            accounts=self.accounts(),
            fx_rates=self.fx_rates(),
            fx_bulletins=self.fx_bulletins(),
            instruments=self.instruments(),
        )

    def pick(self, pool: tuple[list, list], dirty_rate: float = 0.1):
        return self.random.choice(pool[self.random.random() < dirty_rate])

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with 10% duplicated and 50 extra copies of one row."""
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [self.random.choice(rows)] * 50
        )
        return self.random.sample(rows, len(rows))

    def line_numbers(self, count: int) -> list[int]:
        steps = (
            self.pick(([1, 1, 2], [3000, 5000, 2**33, 2**37]), 0.2)
            for _ in range(count - 1)
        )
        return list(
            accumulate(steps, initial=self.random.choice([1, 4090, -9, 2**36 - 5]))
        )

    def size(self, statement_id: int) -> int:
        return 250 if statement_id == 1 else self.random.randint(1, 25)

    def moment(self) -> datetime:
        day_offset = self.pick((range(25), [-400, 45, 400]), 0.05)
        return datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(
            days=day_offset, hours=self.random.choice([0, 15])
        )

    def leg(self, dirty_rate: float = 0.1) -> dict:
        category = self.pick(CATEGORIES, dirty_rate)
        numeric_pools = {
            "quantity": QUANTITIES,
            "price": PRICES,
            "fee": FEES,
            "basis": AMOUNTS,
            "realized_pl": AMOUNTS,
        }
        return {
            "asset_category": category,
            "currency": self.pick(CURRENCIES, dirty_rate),
            "symbol": self.pick(
                OPTION_SYMBOLS if "Options" in (category or "") else STOCK_SYMBOLS
            ),
            "trade_ts": self.pick(([self.moment()], [None]), dirty_rate / 3),
            **{
                column: _to_decimal(self.pick(pool))
                for column, pool in numeric_pools.items()
            },
            "code": self.pick(CODES),
        }

    def entry(self, dirty_rate: float = 0.1) -> dict:
        return {
            "currency": self.pick(CURRENCIES, dirty_rate),
            "cash_date": self.pick(([self.moment().date()], [None]), dirty_rate / 3),
            "description": self.pick(DESCRIPTIONS, 0.2),
            "amount": _to_decimal(self.pick(AMOUNTS)),
        }

    def feed_keys(self) -> list[dict]:
        return [
            {"statement_id": statement_id, "line_no": line_no, "sent_at": self.moment()}
            for statement_id in STATEMENT_IDS
            if statement_id == 1 or self.random.random() < 0.9
            for line_no in self.line_numbers(2 * self.size(statement_id))
        ]

    def trade_legs(self) -> list[dict]:
        repeated_leg = self.leg()
        return [
            key | self.pick(([self.leg()], [repeated_leg, {}]), 0.06)
            for key in self.feed_keys()
        ]

    def cash_entries(self) -> list[dict]:
        section_pool = (["Dividends", *CASH_SECTIONS], ["Transfers", "dividends"])
        return [
            key | self.entry() | {"section": self.pick(section_pool)}
            for key in self.feed_keys()
        ]

    def trade_corrections(self, legs: list[dict]) -> list[dict]:
        unmatched_keys = [
            {"statement_id": statement_id, "line_no": 7}
            for statement_id in (2, 3, 777, 778)
        ]
        targets = [*self.random.sample(legs, 60), *unmatched_keys, *[legs[0]] * 20]
        return [
            self.random.choice(targets)
            | self.leg()
            | {
                "correction_id": correction_id,
                "issued_at": self.moment(),
                "change_type": self.pick(
                    (["add", "amend", "cancel"], [None, "Cancel", "original"])
                ),
            }
            for correction_id in range(-5, 150)
        ]

    def section(
        self, name: str, fields: list[str], records: list[list], dirty_rate: float
    ) -> list[str]:
        """Build a section's CSV lines with a random field order, repeated headers, schema drift and total rows."""
        header = [
            "Header",
            *self.random.sample([*fields, "", "Account"], len(fields) + 2),
            fields[0],
        ]
        if self.random.random() < dirty_rate:
            header.remove(self.random.choice(fields))
        rows = [header]
        for values in records:
            record = dict(zip(fields, values, strict=True))
            record["Header"] = self.pick(
                (["Data"], ["SubTotal", "SubTotal", "Total", "Total", None, "Totals"]),
                0.3,
            )
            if name in CASH_SECTIONS:
                record["Currency"] = self.pick(
                    ([record["Currency"]], ["Total", "Total", "Total in EUR"]), 0.25
                )
            cells = [record.get(field) for field in header]
            rows.append(
                self.pick(
                    (
                        [cells],
                        [cells[:5], [*cells, "surplus"], ["Header", *header[:0:-1]]],
                    ),
                    dirty_rate,
                )
            )
            rows.extend(
                self.pick(
                    ([[]], [[header], [[*header, "", ""]], [[*header, "Extra"]]]), 0.08
                )
            )
        return [",".join(self.cell(value) for value in [name, *row]) for row in rows]

    def cell(self, value: object) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or "," in text or self.random.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def printed(self, value: object, dirty_rate: float) -> object:
        if isinstance(value, Decimal):
            return self.pick(([value], EDGE_CASE_NUMBERS), dirty_rate / 2)
        if isinstance(value, date):
            valid_value = (
                value
                if dirty_rate or value.year == 2020
                else datetime(2020, 1, 4, 9, 30)
            )
            return self.pick(
                ([str(valid_value).replace(" ", ", ")], EDGE_CASE_TIMESTAMPS),
                dirty_rate,
            )
        return value

    def statement_text(self, statement_id: int) -> list[str | None]:
        dirty_rate = 0.15 if statement_id % 3 == 0 else 0.0
        n_trades = self.size(statement_id)
        periods = [
            [
                "Period",
                self.pick(
                    (
                        ["January 1, 2020 - December 31, 2020"],
                        ["2021", "20", "٢٠٢٠", None],
                    ),
                    0.4,
                ),
            ]
        ] * 2
        lines = self.section(
            "Statement",
            ["Field Name", "Field Value"],
            [["Alias", "Period"], *periods],
            dirty_rate,
        )
        legs = (self.leg(dirty_rate) for _ in range(n_trades))
        trades = [
            [self.printed(leg[column], dirty_rate) for column in LEG_COLUMNS]
            for leg in legs
        ]
        sections = [("Trades", list(TRADE_FIELDS.values())[1:], trades)]
        for name in CASH_SECTIONS:
            entries = (self.entry(dirty_rate) for _ in range(n_trades // 3))
            columns = ("currency", "cash_date", "amount", "description")
            records = [
                [self.printed(entry[column], dirty_rate) for column in columns]
                for entry in entries
            ]
            sections.append((name, list(PAYOUT_FIELDS.values()), records))
        for name, fields, records in sections:
            if statement_id == 1 or (statement_id != 2 and self.random.random() < 0.8):
                lines += self.section(name, fields, records, dirty_rate)
        lines = [self.pick(([line], [BYTE_ORDER_MARK + line]), 0.03) for line in lines]
        for edge_case_line in self.random.sample(
            EDGE_CASE_LINES, 6 if dirty_rate else 0
        ):
            lines.insert(self.random.randrange(len(lines)), edge_case_line)
        return lines

    def statement_lines(self) -> list[dict]:
        rows = []
        for statement_id in STATEMENT_IDS:
            lines = self.statement_text(statement_id)
            for line_no, line in zip(self.line_numbers(len(lines)), lines, strict=True):
                rows.append(
                    {
                        "statement_id": statement_id,
                        "line_no": line_no,
                        "line_text": line,
                        "sent_at": self.moment(),
                    }
                )
        return rows

    def statement_files(self) -> list[dict]:
        files = []
        for file_id in range(70):
            statement_id = self.pick((STATEMENT_IDS, [4]), 0.3)
            line_ending = self.random.choice(["\n", "\r\n"])
            text = line_ending.join(
                line or "" for line in self.statement_text(statement_id)
            )
            edge_case_texts = [
                None,
                "",
                BYTE_ORDER_MARK,
                "\r\n\n",
                "<p>hello</p>",
                text + "\r",
                text[:300],
                2 * BYTE_ORDER_MARK + text,
            ]
            files.append(
                {
                    "file_id": file_id * 3 - 10,
                    "statement_id": statement_id,
                    "file_name": self.random.choice(
                        ["statement.csv", "../_x.gz", None]
                    ),
                    "uploaded_at": datetime(2021, 1, self.random.randint(1, 3)),
                    "file_text": self.pick(
                        (
                            [text, text + line_ending, BYTE_ORDER_MARK + text],
                            edge_case_texts,
                        ),
                        0.25,
                    ),
                }
            )
        return files

    def statements(self) -> list[dict]:
        return [
            {
                "statement_id": statement_id,
                "account_id": (
                    1
                    if statement_id == 1
                    else self.pick(([1, 2, 30, 61, 64, 66, 70, 71], [None, 999]), 0.2)
                ),
                "tax_year": self.pick(
                    ([2019, 2020, 2020], [None, 2015, 2017, 2024]), 0.4
                ),
                "channel": "feed",
            }
            for statement_id in [*STATEMENT_IDS[:-2], 500]
        ]

    def accounts(self) -> list[dict]:
        """Build an account hierarchy with a long chain ending in a cycle, a self-loop, a missing parent and a root."""
        parent_by_account = {account: account + 1 for account in range(1, 65)} | {
            65: 62,
            66: 66,
            70: 888,
            71: 72,
            72: None,
        }
        return [
            {
                "account_id": account,
                "parent_account_id": parent,
                "account_type": self.pick((["joint"], [None])),
            }
            for account, parent in parent_by_account.items()
        ]

    def fx_rates(self) -> list[dict]:
        invalid_rates = [None, 0.0, -1.0, float("nan"), float("inf")]
        day_offsets_by_currency = {
            "USD": range(-9, 60),
            "GBP": range(-9, 60, 4),
            "ISK": [-25, 55],
            "EUR": range(5),
        }
        return [
            {
                "currency": currency,
                "rate_date": FIRST_DAY + timedelta(days=day_offset),
                "rate": self.pick(
                    ([self.random.uniform(0.8, 1.4)], invalid_rates),
                    0.2 if 0 < day_offset < 30 else 0,
                ),
            }
            for currency, day_offsets in day_offsets_by_currency.items()
            for day_offset in day_offsets
        ]

    def fx_bulletins(self) -> list[dict]:
        rate_pool = (
            ["1.25", " 0.9 ", "2"],
            [
                None,
                "",
                " ",
                "N/A",
                " N/A",
                "n/a",
                "0",
                "-1",
                "1,25",
                "1.",
                "\t1",
                "9" * 400,
            ],
        )
        return [
            {
                "bulletin_id": bulletin_id,
                "published_at": datetime(2021, 1, self.random.randint(1, 2)),
                "rate_date": self.pick(
                    ([self.moment().date()], [None, FIRST_DAY + timedelta(days=500)]),
                    0.2,
                ),
                **{
                    currency: self.pick(rate_pool, 0.6)
                    for currency in ("usd", "gbp", "isk")
                },
            }
            for bulletin_id in range(40)
        ]

    def instruments(self) -> list[dict]:
        successors = {f"OLD{i}": f"OLD{i + 1}" for i in range(20)} | {
            "RING1": "RING3",
            "RING3": "RING2",
        }
        return [
            {
                "symbol": "AAA",
                "security_id": "US01",
                "issuer_country": "US",
                "kind": "share",
                "successor_symbol": "AAA",
            },
            {"symbol": "AA", "security_id": "US01", "kind": "fund"},
            {
                "symbol": "BBB",
                "issuer_country": "DE",
                "kind": "reit",
                "successor_symbol": "OLD7",
            },
            {"symbol": "SAP", "security_id": "BMG4", "issuer_country": "DE"},
            {"symbol": "RING2", "kind": "fund", "successor_symbol": "RING3"},
            *(
                {"symbol": symbol, "kind": "share", "successor_symbol": successor}
                for symbol, successor in successors.items()
            ),
        ]


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)
