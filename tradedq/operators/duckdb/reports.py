"""Expected-result SQL (DuckDB) of the rule summaries and report roll-ups."""

from tradedq.operators.duckdb.common import CLEAN_CTES, FORWARDS, PERMITTED, parse_date, parse_money, strip


def _summary_ctes(source: str) -> str:
    """Per-rule evaluated and failed counts over ``source`` (a relation with trade columns)."""
    return f"""src AS (SELECT * FROM {source}),
lim AS (SELECT counterparty_id, counterparty_name, {parse_money('credit_limit_eur')} AS lim FROM counterparty_limits),
exposure AS (SELECT counterparty_id, coalesce(sum({parse_money('notional_amount')}), 0) AS total
             FROM src WHERE status = 'ACTIVE' AND counterparty_id IS NOT NULL GROUP BY counterparty_id),
dated AS (SELECT trade_id, {parse_date('CAST(trade_date AS VARCHAR)')} AS td, {parse_date('CAST(value_date AS VARCHAR)')} AS vd,
                 {parse_date('CAST(maturity_date AS VARCHAR)')} AS md, instrument_type FROM src),
counts AS (
  SELECT 'V1' AS rule_id, count(*) AS evaluated,
         count(*) FILTER (WHERE trade_id IS NULL OR trade_date IS NULL OR counterparty_id IS NULL
                          OR notional_amount IS NULL OR instrument_type IS NULL) AS failed FROM src
  UNION ALL
  SELECT 'V2', count(*), count(*) FILTER (WHERE {strip('instrument_type')} IS NULL OR {strip('instrument_type')} NOT IN {PERMITTED}) FROM src
  UNION ALL
  SELECT 'V3', count(*), count(*) FILTER (WHERE counterparty_id IS NULL OR counterparty_id NOT IN
         (SELECT counterparty_id FROM counterparty_limits WHERE counterparty_id IS NOT NULL)) FROM src
  UNION ALL
  SELECT 'V4_V5', (SELECT count(*) FROM src), count(DISTINCT trade_id) + max(CASE WHEN trade_id IS NULL THEN 1 ELSE 0 END)
    FROM dated WHERE coalesce(vd < td, false) OR coalesce(instrument_type IN {FORWARDS} AND md <= vd, false)
  UNION ALL
  SELECT 'V6', count(*), count(*) FILTER (WHERE {parse_money('notional_amount')} <= 0) FROM src
  UNION ALL
  SELECT 'V10', (SELECT count(*) FROM exposure),
         (SELECT count(DISTINCT e.counterparty_id) FROM exposure e JOIN lim l ON e.counterparty_id = l.counterparty_id
          WHERE e.total > l.lim)
  UNION ALL
  SELECT 'V13', count(*) FILTER (WHERE status = 'ACTIVE'),
         count(*) FILTER (WHERE status = 'ACTIVE' AND trade_repository_ref IS NULL) FROM src
  UNION ALL
  SELECT 'V15', (SELECT count(*) FROM src), coalesce(sum(n), 0)
    FROM (SELECT count(*) AS n FROM src GROUP BY trade_id HAVING count(*) > 1)
),
meta AS (
  SELECT * FROM (VALUES
    (1, 'V1', 'COMPLETENESS', 'No null values in mandatory fields', NULL),
    (2, 'V2', 'COMPLETENESS', 'All instrument types from permitted list', NULL),
    (3, 'V3', 'COMPLETENESS', 'All counterparty IDs reference a known counterparty', NULL),
    (4, 'V4_V5', 'FINANCIAL_LOGIC', 'value_date >= trade_date AND maturity_date > value_date', NULL),
    (5, 'V6', 'FINANCIAL_LOGIC', 'notional_amount must be positive', NULL),
    (6, 'V10', 'LIMIT_MONITORING', 'Total exposure per counterparty <= credit limit', NULL),
    (7, 'V13', 'REGULATORY', 'All ACTIVE trades must have a trade_repository_ref', 'Null trade_repository_ref = EMIR reporting gap'),
    (8, 'V15', 'REGULATORY', 'No duplicate trade_id values', NULL)
  ) v(ordinal, rule_id, category, description, regulatory_note)
),
summary AS (
  SELECT m.ordinal::BIGINT AS ordinal, m.rule_id, m.category, m.description,
         (c.evaluated - coalesce(c.failed, 0))::BIGINT AS passed, coalesce(c.failed, 0)::BIGINT AS failed,
         CASE WHEN coalesce(c.failed, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         m.regulatory_note::VARCHAR AS regulatory_note
  FROM meta m JOIN counts c ON m.rule_id = c.rule_id
)"""


RULE_SUITE = f"WITH {CLEAN_CTES}, {_summary_ctes('clean')} SELECT * FROM summary ORDER BY ordinal"

VALIDATE_RAW_REPORT = f"WITH {_summary_ctes('raw_transactions')} SELECT * FROM summary ORDER BY ordinal"

PROFILE_CLEAN_VALIDATE = f"""WITH {CLEAN_CTES}, {_summary_ctes('clean')}
SELECT row_number() OVER (ORDER BY ordinal)::BIGINT AS ordinal, rule_id, category, description, passed, failed, status,
       regulatory_note
FROM summary WHERE rule_id <> 'V2' ORDER BY ordinal
"""

REPORT_VERDICT = f"""WITH {CLEAN_CTES}, {_summary_ctes('clean')}
SELECT TIMESTAMP '2026-01-01 00:00:00' AS generated_at,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS overall_status,
       count(*) AS total_rules_run, count(*) FILTER (WHERE status = 'PASS') AS rules_passed,
       count(*) FILTER (WHERE status = 'FAIL') AS rules_failed,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'Data approved for downstream use.'
            ELSE 'Data NOT approved. ' || count(*) FILTER (WHERE status = 'FAIL') || ' rule(s) failed. Review failures before use.'
       END AS recommendation
FROM summary
"""

REPORT_BY_CATEGORY = f"""WITH {CLEAN_CTES}, {_summary_ctes('clean')},
cats AS (SELECT * FROM (VALUES (0, 'COMPLETENESS'), (1, 'FINANCIAL_LOGIC'), (2, 'RECONCILIATION'),
                               (3, 'LIMIT_MONITORING'), (4, 'REGULATORY')) v(o, category))
SELECT cats.category,
       coalesce(list(s.rule_id ORDER BY s.ordinal) FILTER (WHERE s.rule_id IS NOT NULL), []) AS rule_ids,
       count(s.rule_id) AS rules_run, count(*) FILTER (WHERE s.status = 'FAIL') AS rules_failed
FROM cats LEFT JOIN summary s ON cats.category = s.category
GROUP BY cats.o, cats.category ORDER BY cats.o
"""

REPORT_FAILURES_ONLY = f"""WITH {CLEAN_CTES}, {_summary_ctes('clean')}
SELECT rule_id, category, description, passed, failed FROM summary WHERE status = 'FAIL' ORDER BY ordinal
"""
