"""Expected-result SQL (DuckDB) of the SQL-form checks, profiles and dictionary checks."""

from tradedq.operators.duckdb.common import PERMITTED, parse_date, parse_money, strip

SQL_NULL_MANDATORY = """
SELECT trade_id, 'NULL_MANDATORY_FIELD' AS failure_type FROM raw_transactions
WHERE trade_id IS NULL OR trade_date IS NULL OR counterparty_id IS NULL OR notional_amount IS NULL OR instrument_type IS NULL
"""

SQL_NONPOSITIVE_NOTIONAL = f"""
SELECT trade_id, notional_amount, 'NEGATIVE_NOTIONAL' AS failure_type FROM raw_transactions
WHERE {parse_money('notional_amount')} <= 0
"""

SQL_MISSING_EMIR = """
SELECT trade_id, trade_date, instrument_type, 'MISSING_EMIR_REFERENCE' AS failure_type FROM raw_transactions
WHERE status = 'ACTIVE' AND (trade_repository_ref IS NULL OR trade_repository_ref = '')
"""

SQL_DUPLICATE_IDS = """
SELECT trade_id, count(*) AS occurrence_count FROM raw_transactions GROUP BY trade_id HAVING count(*) > 1
"""

PROFILE_SHAPE = """
SELECT 'raw_transactions' AS table_name, count(*) AS row_count, 16::BIGINT AS column_count,
  ['trade_id', 'trade_date', 'value_date', 'maturity_date', 'instrument_type', 'base_currency', 'quote_currency',
   'notional_amount', 'notional_currency', 'counterparty_id', 'buy_sell', 'status', 'trade_repository_ref',
   'clearing_eligible', 'booking_timestamp', 'source_system'] AS column_names
FROM raw_transactions
UNION ALL
SELECT 'counterparty_limits', count(*), 6,
  ['counterparty_id', 'counterparty_name', 'country', 'credit_limit_eur', 'credit_rating', 'approved_date']
FROM counterparty_limits
UNION ALL
SELECT 'position_summary', count(*), 5,
  ['counterparty_id', 'currency', 'net_notional_eur', 'active_trade_count', 'report_date']
FROM position_summary
"""

PROFILE_DUPLICATES = """
WITH rep AS (SELECT trade_id FROM raw_transactions GROUP BY trade_id HAVING count(*) > 1)
SELECT DISTINCT r.trade_id, r.booking_timestamp, (SELECT count(trade_id) FROM rep) AS repeated_id_count
FROM raw_transactions r JOIN rep ON r.trade_id IS NOT DISTINCT FROM rep.trade_id
"""

PROFILE_BLANK_COUNTERPARTY = """
SELECT trade_id, counterparty_id FROM raw_transactions WHERE counterparty_id IS NULL OR counterparty_id = ''
"""

PROFILE_INVALID_INSTRUMENTS = f"""
SELECT trade_id, instrument_type FROM raw_transactions
WHERE {strip('instrument_type')} IS NULL OR {strip('instrument_type')} NOT IN {PERMITTED}
"""


def _pattern(table: str, column: str, pattern: str) -> str:
    return (
        f"SELECT '{table}', '{column}', 'PATTERN', count(*) FROM {table} "
        f"WHERE {column} IS NOT NULL AND NOT regexp_full_match({column}, '{pattern}')"
    )


def _enum(table: str, column: str, values: str) -> str:
    return f"SELECT '{table}', '{column}', 'ENUM', count(*) FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN {values}"


DICTIONARY_CHECKS = "\nUNION ALL\n".join(
    [
        "SELECT 'raw_transactions' AS table_name, 'trade_id' AS column_name, 'PATTERN' AS check_name, count(*) AS violations "
        "FROM raw_transactions WHERE trade_id IS NOT NULL AND NOT regexp_full_match(trade_id, 'TRD-[0-9]+')",
        "SELECT 'raw_transactions', 'trade_id', 'UNIQUE', coalesce(sum(n), 0) FROM "
        "(SELECT count(*) AS n FROM raw_transactions WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)",
        _pattern("raw_transactions", "counterparty_id", "CP[0-9]+"),
        "SELECT 'raw_transactions', 'counterparty_id', 'FOREIGN_KEY', count(*) FROM raw_transactions t "
        "WHERE t.counterparty_id IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM counterparty_limits l WHERE l.counterparty_id = t.counterparty_id)",
        _enum("raw_transactions", "instrument_type", PERMITTED),
        _enum("raw_transactions", "buy_sell", "('BUY', 'SELL')"),
        _enum("raw_transactions", "status", "('ACTIVE', 'SETTLED', 'PENDING', 'CANCELLED')"),
        _pattern("raw_transactions", "base_currency", "[A-Z]{3}"),
        _pattern("raw_transactions", "quote_currency", "[A-Z]{3}"),
        _pattern("raw_transactions", "notional_currency", "[A-Z]{3}"),
        _enum("raw_transactions", "clearing_eligible", "('TRUE', 'FALSE')"),
        _pattern("counterparty_limits", "counterparty_id", "CP[0-9]+"),
        "SELECT 'counterparty_limits', 'counterparty_id', 'UNIQUE', coalesce(sum(n), 0) FROM "
        "(SELECT count(*) AS n FROM counterparty_limits WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id HAVING count(*) > 1)",
        f"SELECT 'counterparty_limits', 'credit_limit_eur', 'POSITIVE', count(*) FROM counterparty_limits "
        f"WHERE credit_limit_eur IS NOT NULL AND coalesce({parse_money('credit_limit_eur')} > 0, false) = false",
        "SELECT 'position_summary', 'counterparty_id', 'FOREIGN_KEY', count(*) FROM position_summary p "
        "WHERE p.counterparty_id IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM counterparty_limits l WHERE l.counterparty_id = p.counterparty_id)",
        _pattern("position_summary", "currency", "[A-Z]{3}"),
        "SELECT 'position_summary', 'active_trade_count', 'NON_NEGATIVE_INTEGER', count(*) FROM position_summary "
        "WHERE active_trade_count IS NOT NULL AND NOT regexp_full_match(active_trade_count, '[0-9]+')",
        f"SELECT 'position_summary', 'report_date', 'DATE', count(*) FROM position_summary "
        f"WHERE report_date IS NOT NULL AND {parse_date('report_date')} IS NULL",
    ]
)
