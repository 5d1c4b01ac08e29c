"""Expected-result SQL (DuckDB) of the reading and cleaning jobs."""

from tradedq.operators.duckdb.common import (
    CLEAN_CTES,
    COLS,
    PERMITTED,
    TRADE_COLUMNS,
    parse_date,
    parse_money,
    parse_ts,
    strip,
)

READ_RAW_TRADES = f"SELECT {COLS} FROM raw_transactions"

STRIP_STRINGS = "SELECT " + ", ".join(f"{strip(c)} AS {c}" for c in TRADE_COLUMNS) + " FROM raw_transactions"

NORMALIZE_NULLS = "SELECT " + ", ".join(f"nullif({c}, 'nan') AS {c}" for c in TRADE_COLUMNS) + " FROM raw_transactions"

PARSE_DATES = (
    f"SELECT trade_id, {parse_date('trade_date')} AS trade_date, {parse_date('value_date')} AS value_date, "
    f"{parse_date('maturity_date')} AS maturity_date FROM raw_transactions"
)

STANDARDIZE_DATES = (
    f"SELECT trade_id, strftime({parse_date('trade_date')}, '%Y-%m-%d') AS trade_date, "
    f"strftime({parse_date('value_date')}, '%Y-%m-%d') AS value_date, "
    f"strftime({parse_date('maturity_date')}, '%Y-%m-%d') AS maturity_date FROM raw_transactions"
)

PARSE_TIMESTAMPS = f"SELECT trade_id, {parse_ts('booking_timestamp')} AS booking_timestamp FROM raw_transactions"

COERCE_NUMERIC = f"SELECT trade_id, notional_amount, {parse_money('notional_amount')} AS notional_value FROM raw_transactions"

_RAW_ORDER = ", ".join(
    [f"{parse_ts('booking_timestamp')} DESC NULLS LAST", f"{parse_money('notional_amount')} DESC NULLS LAST"]
    + [f"{c} DESC NULLS LAST" for c in TRADE_COLUMNS]
)

DEDUP_KEEP_LATEST = f"""
SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY {_RAW_ORDER}) AS rn FROM raw_transactions
) WHERE rn = 1
"""

FILTER_PERMITTED = f"SELECT {COLS} FROM raw_transactions WHERE {strip('instrument_type')} IN {PERMITTED}"

CLEAN_TRANSACTIONS = f"WITH {CLEAN_CTES} SELECT * FROM clean"


_CLEANED = ",\n    ".join(f"nullif({strip(c)}, 'nan') AS c_{c}" for c in TRADE_COLUMNS)
_AUDIT_ORDER = ", ".join(
    [f"{parse_ts('c_booking_timestamp')} DESC NULLS LAST", f"{parse_money('c_notional_amount')} DESC NULLS LAST"]
    + [f"c_{c} DESC NULLS LAST" for c in TRADE_COLUMNS]
    + [f"{c} DESC NULLS LAST" for c in TRADE_COLUMNS]
)
_REPAIRED = ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {c} IS DISTINCT FROM c_{c} THEN '{c}' END" for c in TRADE_COLUMNS
)

CLEANING_AUDIT = f"""
WITH cleaned AS (
  SELECT *,
    {_CLEANED}
  FROM raw_transactions
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c_trade_id ORDER BY {_AUDIT_ORDER}) AS rn FROM cleaned
)
SELECT {COLS},
       list_filter([{_REPAIRED}], lambda x: x IS NOT NULL) AS repaired_columns,
       CASE WHEN rn > 1 THEN 'SUPERSEDED'
            WHEN c_instrument_type IN {PERMITTED} THEN 'KEPT'
            ELSE 'INVALID_INSTRUMENT' END AS fate
FROM ranked
"""
