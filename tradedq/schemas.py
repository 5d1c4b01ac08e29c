"""Declared schemas of the three raw exports and the business value sets.

Raw data is always read with these all-text schemas so that bad values survive
to be reported; operators coerce only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRADE_COLUMNS = [
    "trade_id",
    "trade_date",
    "value_date",
    "maturity_date",
    "instrument_type",
    "base_currency",
    "quote_currency",
    "notional_amount",
    "notional_currency",
    "counterparty_id",
    "buy_sell",
    "status",
    "trade_repository_ref",
    "clearing_eligible",
    "booking_timestamp",
    "source_system",
]

LIMIT_COLUMNS = [
    "counterparty_id",
    "counterparty_name",
    "country",
    "credit_limit_eur",
    "credit_rating",
    "approved_date",
]

POSITION_COLUMNS = [
    "counterparty_id",
    "currency",
    "net_notional_eur",
    "active_trade_count",
    "report_date",
]


def all_text(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_TRADES_SCHEMA = all_text(TRADE_COLUMNS)
LIMITS_SCHEMA = all_text(LIMIT_COLUMNS)
POSITIONS_SCHEMA = all_text(POSITION_COLUMNS)

# Stored table name -> declared all-text schema.
DECLARED_SCHEMAS = {
    "raw_transactions": RAW_TRADES_SCHEMA,
    "counterparty_limits": LIMITS_SCHEMA,
    "position_summary": POSITIONS_SCHEMA,
}

DATE_COLUMNS = ["trade_date", "value_date", "maturity_date"]

# Instrument types a trade may carry, matched exactly (case matters).
PERMITTED_INSTRUMENTS = ["FX_FORWARD", "INTEREST_RATE_SWAP", "CASH_DEPOSIT", "COMMODITY_FORWARD"]

# Instruments with a maturity that must fall after the value date (all but cash deposits).
FORWARD_INSTRUMENTS = ["FX_FORWARD", "INTEREST_RATE_SWAP", "COMMODITY_FORWARD"]

# Mandatory trade fields: a null in any of them is a completeness failure.
MANDATORY_FIELDS = ["trade_id", "trade_date", "counterparty_id", "notional_amount", "instrument_type"]

# Report categories, in report order.
CATEGORIES = ["COMPLETENESS", "FINANCIAL_LOGIC", "RECONCILIATION", "LIMIT_MONITORING", "REGULATORY"]

TRADE_STATUSES = ["ACTIVE", "SETTLED", "PENDING", "CANCELLED"]
BUY_SELL = ["BUY", "SELL"]

# Money is exact decimal so that sums do not depend on partition order.
MONEY = T.DecimalType(24, 6)
MONEY_SQL = "decimal(24,6)"
# Sums of money over any number of trades.
SUM_SQL = "decimal(38,6)"

# The five star-schema tables, in load order.
STAR_TABLES = ["DIM_COUNTERPARTY", "DIM_INSTRUMENT", "DIM_DATE", "DIM_CURRENCY", "FACT_TRANSACTIONS"]
