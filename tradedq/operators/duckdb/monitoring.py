"""Expected-result SQL (DuckDB) of monitoring and analytics jobs."""

from tradedq.operators.duckdb.common import CLEAN_CTES, FORWARDS, parse_money, parse_ts

_W = f"WITH {CLEAN_CTES}"

_FLAGS = f"""flags AS (
  SELECT c.*,
    (c.trade_id IS NULL OR c.trade_date IS NULL OR c.counterparty_id IS NULL OR c.notional_amount IS NULL
       OR c.instrument_type IS NULL) AS f1,
    (c.counterparty_id IS NULL OR NOT EXISTS
       (SELECT 1 FROM counterparty_limits l WHERE l.counterparty_id = c.counterparty_id)) AS f3,
    (coalesce(c.value_date < c.trade_date, false)
       OR coalesce(c.instrument_type IN {FORWARDS} AND c.maturity_date <= c.value_date, false)) AS f45,
    coalesce({parse_money('c.notional_amount')} <= 0, false) AS f6,
    (c.status = 'ACTIVE' AND c.trade_repository_ref IS NULL) AS f13
  FROM clean c
)"""

FAILURES_BY_SOURCE_SYSTEM = f"""{_W}, {_FLAGS}
SELECT source_system, 'V1' AS rule_id, count(*) AS trades, count(*) FILTER (WHERE f1) AS failed FROM flags GROUP BY source_system
UNION ALL SELECT source_system, 'V3', count(*), count(*) FILTER (WHERE f3) FROM flags GROUP BY source_system
UNION ALL SELECT source_system, 'V4_V5', count(*), count(*) FILTER (WHERE f45) FROM flags GROUP BY source_system
UNION ALL SELECT source_system, 'V6', count(*), count(*) FILTER (WHERE f6) FROM flags GROUP BY source_system
UNION ALL SELECT source_system, 'V13', count(*), count(*) FILTER (WHERE f13) FROM flags GROUP BY source_system
"""

QUARANTINE_REJECTS = f"""{_W}, {_FLAGS}
SELECT trade_id,
       list_filter([CASE WHEN f1 THEN 'V1' END, CASE WHEN f3 THEN 'V3' END, CASE WHEN f45 THEN 'V4_V5' END,
                    CASE WHEN f6 THEN 'V6' END, CASE WHEN f13 THEN 'V13' END], lambda x: x IS NOT NULL) AS reasons
FROM flags WHERE f1 OR f3 OR f45 OR f6 OR f13
"""

LIMIT_UTILISATION = f"""{_W},
e AS (SELECT counterparty_id, coalesce(sum({parse_money('notional_amount')}), 0) AS total
      FROM clean WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id)
SELECT e.counterparty_id, CAST(e.total AS DECIMAL(24,6)) AS total_exposure_eur,
       CAST({parse_money('l.credit_limit_eur')} AS DECIMAL(24,6)) AS credit_limit_eur,
       CASE WHEN {parse_money('l.credit_limit_eur')} <> 0
            THEN CAST(e.total AS DOUBLE) / CAST({parse_money('l.credit_limit_eur')} AS DOUBLE) END AS utilisation
FROM e LEFT JOIN counterparty_limits l ON e.counterparty_id = l.counterparty_id
"""

EMIR_GAP_TABLE = f"""{_W}
SELECT counterparty_id, instrument_type, count(*) AS active_trades,
       count(*) FILTER (WHERE trade_repository_ref IS NULL) AS missing_refs,
       CAST(coalesce(sum({parse_money('notional_amount')}) FILTER (WHERE trade_repository_ref IS NULL), 0) AS DECIMAL(24,6))
         AS missing_notional_eur
FROM clean WHERE status = 'ACTIVE' GROUP BY counterparty_id, instrument_type
"""

STREAM_EMIR_GAPS_DAILY = f"""
WITH t AS (
  SELECT CAST({parse_ts('booking_timestamp')} AS DATE) AS d, status, trade_repository_ref FROM raw_transactions
)
SELECT d AS booking_day, count(*) AS active_bookings,
       count(*) FILTER (WHERE trade_repository_ref IS NULL OR trade_repository_ref = '') AS missing_ref
FROM t WHERE status = 'ACTIVE' AND d IS NOT NULL GROUP BY d
"""

RELEASED_TRADES = f"""{_W}, {_FLAGS}
SELECT trade_id, trade_date, value_date, counterparty_id, instrument_type, notional_currency,
       CASE WHEN notional_currency IN ('EUR', 'GBP', 'CHF') THEN 'Europe' WHEN notional_currency = 'USD' THEN 'North America'
            WHEN notional_currency IS NOT NULL THEN 'Asia' END AS currency_region,
       {parse_money('notional_amount')} AS notional_amount_eur, status
FROM flags WHERE NOT coalesce(f1 OR f3 OR f45 OR f6 OR f13, false)
"""
