"""Expected-result SQL (DuckDB) of the rule jobs (failing records)."""

from tradedq.operators.duckdb.common import CLEAN_CTES, FORWARDS, PERMITTED, parse_money, strip

_W = f"WITH {CLEAN_CTES}"

RULE_COMPLETENESS = f"""{_W}
SELECT trade_id FROM clean
WHERE trade_id IS NULL OR trade_date IS NULL OR counterparty_id IS NULL OR notional_amount IS NULL OR instrument_type IS NULL
"""

RULE_INSTRUMENT_TYPES = f"""
SELECT trade_id, {strip('instrument_type')} AS instrument_type FROM raw_transactions
WHERE {strip('instrument_type')} IS NULL OR {strip('instrument_type')} NOT IN {PERMITTED}
"""

RULE_KNOWN_COUNTERPARTIES = f"""{_W}
SELECT trade_id, counterparty_id FROM clean c
WHERE c.counterparty_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM counterparty_limits l WHERE l.counterparty_id = c.counterparty_id)
"""

RULE_DATE_LOGIC = f"""{_W}
SELECT trade_id, trade_date, value_date, maturity_date FROM clean
WHERE coalesce(value_date < trade_date, false)
   OR coalesce(instrument_type IN {FORWARDS} AND maturity_date <= value_date, false)
"""

RULE_POSITIVE_NOTIONAL = f"""{_W}
SELECT trade_id, notional_amount FROM clean WHERE {parse_money('notional_amount')} <= 0
"""

_EXPOSURE = f"""exposure AS (
  SELECT counterparty_id, coalesce(sum({parse_money('notional_amount')}), 0) AS total
  FROM clean WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id
),
lims AS (
  SELECT counterparty_id, counterparty_name, {parse_money('credit_limit_eur')} AS lim FROM counterparty_limits
)"""

RULE_COUNTERPARTY_LIMITS = f"""{_W}, {_EXPOSURE}
SELECT e.counterparty_id, l.counterparty_name,
       CAST(e.total AS DECIMAL(24,6)) AS total_exposure_eur,
       CAST(l.lim AS DECIMAL(24,6)) AS credit_limit_eur,
       CAST(e.total - l.lim AS DECIMAL(24,6)) AS breach_amount_eur
FROM exposure e JOIN lims l ON e.counterparty_id = l.counterparty_id
WHERE e.total > l.lim
"""

NET_EXPOSURE = f"""{_W},
exposure AS (
  SELECT counterparty_id,
         coalesce(sum(CASE WHEN buy_sell = 'SELL' THEN -{parse_money('notional_amount')} ELSE {parse_money('notional_amount')} END), 0) AS total
  FROM clean WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id
),
lims AS (
  SELECT counterparty_id, counterparty_name, {parse_money('credit_limit_eur')} AS lim FROM counterparty_limits
)
SELECT e.counterparty_id, l.counterparty_name,
       CAST(e.total AS DECIMAL(24,6)) AS net_exposure_eur,
       CAST(l.lim AS DECIMAL(24,6)) AS credit_limit_eur,
       CAST(e.total - l.lim AS DECIMAL(24,6)) AS breach_amount_eur
FROM exposure e JOIN lims l ON e.counterparty_id = l.counterparty_id
WHERE e.total > l.lim
"""

RULE_EMIR_REPORTING = f"""{_W}
SELECT trade_id, trade_date, instrument_type FROM clean
WHERE status = 'ACTIVE' AND trade_repository_ref IS NULL
"""

RULE_NO_DUPLICATES = """
SELECT r.trade_id, r.booking_timestamp FROM raw_transactions r
JOIN (SELECT trade_id FROM raw_transactions GROUP BY trade_id HAVING count(*) > 1) d
  ON r.trade_id IS NOT DISTINCT FROM d.trade_id
"""

RULE_LARGE_TRADES = f"""{_W}
SELECT trade_id, status, {parse_money('notional_amount')} AS notional_value FROM clean
WHERE {parse_money('notional_amount')} > 100000000
"""

RULE_STALE_PENDING = f"""{_W}
SELECT trade_id, trade_date, CAST(date_diff('day', trade_date, DATE '2025-12-31') AS BIGINT) AS age_days FROM clean
WHERE status = 'PENDING' AND date_diff('day', trade_date, DATE '2025-12-31') > 30
"""

RULE_CLEARING_THRESHOLD = f"""{_W}
SELECT trade_id, {parse_money('notional_amount')} AS notional_value, clearing_eligible FROM clean
WHERE {parse_money('notional_amount')} > 50000000
  AND coalesce(upper({strip('clearing_eligible')}) IN ('TRUE', 'Y', 'YES'), false) = false
"""

FAILING_FIELDS = f"""{_W}
SELECT trade_id, 'trade_id' AS field, 'NULL' AS problem FROM clean WHERE trade_id IS NULL
UNION ALL SELECT trade_id, 'trade_date', 'NULL' FROM clean WHERE trade_date IS NULL
UNION ALL SELECT trade_id, 'counterparty_id', 'NULL' FROM clean WHERE counterparty_id IS NULL
UNION ALL SELECT trade_id, 'notional_amount', 'NULL' FROM clean WHERE notional_amount IS NULL
UNION ALL SELECT trade_id, 'instrument_type', 'NULL' FROM clean WHERE instrument_type IS NULL
UNION ALL SELECT trade_id, 'value_date', 'BEFORE_TRADE_DATE' FROM clean WHERE value_date < trade_date
UNION ALL SELECT trade_id, 'maturity_date', 'NOT_AFTER_VALUE_DATE' FROM clean
  WHERE instrument_type IN {FORWARDS} AND maturity_date <= value_date
"""
