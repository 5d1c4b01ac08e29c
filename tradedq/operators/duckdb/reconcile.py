"""Expected-result SQL (DuckDB) of reconciliation and position jobs."""

from tradedq.operators.duckdb.common import CLEAN_CTES, parse_count, parse_date, parse_money

_W = f"WITH {CLEAN_CTES}"

_P = f"""p AS (
  SELECT counterparty_id, {parse_money('net_notional_eur')} AS v, {parse_count('active_trade_count')} AS c
  FROM position_summary WHERE {parse_date('report_date')} = DATE '2025-12-31'
)"""

RECON_EXPOSURE = f"""{_W}, {_P},
a AS (SELECT counterparty_id, coalesce(sum({parse_money('notional_amount')}), 0) AS t
      FROM clean WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id),
pp AS (SELECT counterparty_id, sum(v) AS p FROM p WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id),
j AS (SELECT coalesce(a.counterparty_id, pp.counterparty_id) AS counterparty_id, a.t, pp.p,
             a.counterparty_id IS NOT NULL AS in_a, pp.counterparty_id IS NOT NULL AS in_p
      FROM a FULL OUTER JOIN pp ON a.counterparty_id = pp.counterparty_id)
SELECT counterparty_id, CAST(t AS DECIMAL(24,6)) AS trade_exposure_eur, CAST(p AS DECIMAL(24,6)) AS position_eur,
       CAST(t - p AS DECIMAL(24,6)) AS difference_eur,
       CASE WHEN NOT in_a OR NOT in_p OR p IS NULL OR abs(t - p) > 0.0001 * abs(p) THEN 'FAIL' ELSE 'PASS' END AS status
FROM j
"""

RECON_TRADE_COUNT = f"""{_W}, {_P},
a AS (SELECT counterparty_id, count(*) AS n FROM clean WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id),
pp AS (SELECT counterparty_id, coalesce(sum(c), 0) AS n FROM p WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id)
SELECT coalesce(a.counterparty_id, pp.counterparty_id) AS counterparty_id,
       coalesce(a.n, 0)::BIGINT AS trade_count, coalesce(pp.n, 0)::BIGINT AS position_count,
       CASE WHEN coalesce(a.n, 0) = coalesce(pp.n, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM a FULL OUTER JOIN pp ON a.counterparty_id = pp.counterparty_id
"""

RECON_TOTAL_NOTIONAL = f"""{_W}, {_P},
t AS (SELECT coalesce(sum({parse_money('notional_amount')}), 0) AS t FROM clean WHERE status = 'ACTIVE'),
q AS (SELECT coalesce(sum(v), 0) AS p FROM p)
SELECT CAST(t AS DECIMAL(24,6)) AS trade_total_eur, CAST(p AS DECIMAL(24,6)) AS position_total_eur,
       CAST(t - p AS DECIMAL(24,6)) AS difference_eur,
       CASE WHEN abs(t - p) <= 0.0001 * abs(p) THEN 'PASS' ELSE 'FAIL' END AS status
FROM t, q
"""

POSITION_LIMIT_CHECK = f"""
WITH p AS (
  SELECT {parse_date('report_date')} AS report_date, counterparty_id, sum({parse_money('net_notional_eur')}) AS pos
  FROM position_summary WHERE {parse_date('report_date')} IS NOT NULL GROUP BY 1, 2
)
SELECT p.report_date, p.counterparty_id, CAST(p.pos AS DECIMAL(24,6)) AS position_eur,
       CAST({parse_money('l.credit_limit_eur')} AS DECIMAL(24,6)) AS credit_limit_eur,
       CAST(p.pos - {parse_money('l.credit_limit_eur')} AS DECIMAL(24,6)) AS breach_amount_eur
FROM p JOIN counterparty_limits l ON p.counterparty_id = l.counterparty_id
WHERE p.pos > {parse_money('l.credit_limit_eur')}
"""

POSITION_SNAPSHOT_DIFF = f"""
WITH p AS (
  SELECT counterparty_id, {parse_date('report_date')} AS d, {parse_money('net_notional_eur')} AS v,
         {parse_count('active_trade_count')} AS c
  FROM position_summary
  WHERE {parse_date('report_date')} IN (DATE '2025-09-30', DATE '2025-12-31')
),
g AS (
  SELECT counterparty_id,
         coalesce(sum(v) FILTER (WHERE d = DATE '2025-09-30'), 0) AS b,
         coalesce(sum(v) FILTER (WHERE d = DATE '2025-12-31'), 0) AS a,
         coalesce(sum(c) FILTER (WHERE d = DATE '2025-09-30'), 0) AS cb,
         coalesce(sum(c) FILTER (WHERE d = DATE '2025-12-31'), 0) AS ca
  FROM p GROUP BY counterparty_id
)
SELECT counterparty_id, CAST(b AS DECIMAL(24,6)) AS position_before, CAST(a AS DECIMAL(24,6)) AS position_after,
       CAST(a - b AS DECIMAL(24,6)) AS change_eur, cb::BIGINT AS count_before, ca::BIGINT AS count_after
FROM g
"""
