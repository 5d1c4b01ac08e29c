-- ACTIVE exposure per counterparty against each (counterparty, name, limit) group of limit rows.
-- Trades are summed per counterparty before meeting the limits; a group of k equal limit
-- rows counts every trade k times, as a row-level join would.
WITH exposure AS (
  SELECT counterparty_id, sum(notional_value) AS total
  FROM {transactions}
  WHERE status = 'ACTIVE'
  GROUP BY counterparty_id
),
limit_groups AS (
  SELECT counterparty_id, counterparty_name, credit_limit_value AS credit_limit_eur, count(*) AS k
  FROM {limits}
  GROUP BY counterparty_id, counterparty_name, credit_limit_value
)
SELECT e.counterparty_id,
       l.counterparty_name,
       CAST(e.total * l.k AS DECIMAL(24,6)) AS total_exposure_eur,
       l.credit_limit_eur,
       CAST(e.total * l.k - l.credit_limit_eur AS DECIMAL(24,6)) AS breach_amount_eur
FROM exposure e
JOIN limit_groups l ON e.counterparty_id = l.counterparty_id
WHERE e.total * l.k > l.credit_limit_eur
ORDER BY breach_amount_eur DESC
