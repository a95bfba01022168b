"""Declared schemas of the input tables."""

MONEY = "decimal(20,6)"
MONEY_SUM = "decimal(38,6)"

LINE_KEY = ("statement_id", "line_no")
LEG_COLUMNS = (
    "asset_category",
    "currency",
    "symbol",
    "trade_ts",
    "quantity",
    "price",
    "fee",
    "basis",
    "realized_pl",
    "code",
)

_LINE_KEY_SCHEMA = "statement_id bigint, line_no bigint"
LEG_SCHEMA = (
    "asset_category string, currency string, symbol string, trade_ts timestamp_ntz, "
    f"quantity {MONEY}, price {MONEY}, fee {MONEY}, basis {MONEY}, realized_pl {MONEY}, code string"
)

INPUT_SCHEMAS = {
    "statement_lines": f"{_LINE_KEY_SCHEMA}, line_text string, sent_at timestamp_ntz",
    "statement_files": (
        "file_id bigint, statement_id bigint, file_name string, uploaded_at timestamp_ntz, file_text string"
    ),
    "trade_legs": f"{_LINE_KEY_SCHEMA}, {LEG_SCHEMA}, sent_at timestamp_ntz",
    "carryover_legs": f"{_LINE_KEY_SCHEMA}, {LEG_SCHEMA}, sent_at timestamp_ntz",
    "cash_entries": (
        f"{_LINE_KEY_SCHEMA}, section string, currency string, cash_date date, description string, "
        f"amount {MONEY}, sent_at timestamp_ntz"
    ),
    "trade_corrections": f"correction_id bigint, {_LINE_KEY_SCHEMA}, change_type string, issued_at timestamp_ntz, {LEG_SCHEMA}",
    "statements": "statement_id bigint, account_id bigint, tax_year int, channel string",
    "accounts": "account_id bigint, parent_account_id bigint, account_type string, opened_on date",
    "fx_rates": "currency string, rate_date date, rate double",
    "instruments": (
        "symbol string, security_id string, issuer_name string, issuer_country string, "
        "kind string, currency string, successor_symbol string"
    ),
}
