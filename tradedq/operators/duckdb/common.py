"""SQL fragments shared by the expected-result queries: trimming, strict parsing and cleaning."""

from __future__ import annotations

from tradedq.schemas import PERMITTED_INSTRUMENTS, TRADE_COLUMNS

# Unicode White_Space characters as an RE2 class.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"
NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT_RE = r"[+-]?[0-9]+"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def parse_date(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{DATE_RE}') THEN try_strptime({s}, '%Y-%m-%d')::DATE END)"


def parse_ts(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{TS_RE}') THEN TRY_CAST({s} AS TIMESTAMP) END)"


def parse_money(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUM_RE}') THEN TRY_CAST({s} AS DECIMAL(24,6)) END)"


def parse_count(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{INT_RE}') THEN TRY_CAST({s} AS BIGINT) END)"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


PERMITTED = in_list(PERMITTED_INSTRUMENTS)
FORWARDS = in_list(["FX_FORWARD", "INTEREST_RATE_SWAP", "COMMODITY_FORWARD"])
COLS = ", ".join(TRADE_COLUMNS)

_TRIMMED = ",\n    ".join(f"nullif({strip(c)}, 'nan') AS {c}" for c in TRADE_COLUMNS)
_ORDER = ", ".join(
    [f"{parse_ts('booking_timestamp')} DESC NULLS LAST", f"{parse_money('notional_amount')} DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in TRADE_COLUMNS]
)

# CTEs: ``trimmed`` (step one of cleaning), ``latest`` (one row per trimmed ID) and
# ``clean`` (typed columns, permitted instruments only).
CLEAN_CTES = f"""trimmed AS (
  SELECT
    {_TRIMMED}
  FROM raw_transactions
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {_ORDER}) AS rn FROM trimmed
  ) WHERE rn = 1
),
clean AS (
  SELECT trade_id,
         {parse_date('trade_date')} AS trade_date,
         {parse_date('value_date')} AS value_date,
         {parse_date('maturity_date')} AS maturity_date,
         instrument_type, base_currency, quote_currency, notional_amount, notional_currency,
         counterparty_id, buy_sell, status, trade_repository_ref, clearing_eligible,
         {parse_ts('booking_timestamp')} AS booking_timestamp,
         source_system
  FROM latest
  WHERE instrument_type IN {PERMITTED}
)"""
