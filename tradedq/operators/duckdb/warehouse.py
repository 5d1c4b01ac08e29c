"""Expected-result SQL (DuckDB) of the star-schema jobs."""

from tradedq.operators.duckdb.common import CLEAN_CTES, parse_money

_W = f"WITH {CLEAN_CTES}"

DIM_COUNTERPARTY = """
SELECT row_number() OVER (ORDER BY counterparty_id ASC NULLS FIRST, counterparty_name ASC NULLS FIRST,
         country ASC NULLS FIRST, credit_limit_eur ASC NULLS FIRST, credit_rating ASC NULLS FIRST,
         approved_date ASC NULLS FIRST) AS counterparty_key,
       counterparty_id, counterparty_name, country, credit_limit_eur, credit_rating, approved_date
FROM counterparty_limits
"""

_INSTRUMENTS = """
SELECT * FROM (VALUES
  (1::BIGINT, 'FX_FORWARD', 'FX', true, true),
  (2::BIGINT, 'INTEREST_RATE_SWAP', 'RATES', true, true),
  (3::BIGINT, 'CASH_DEPOSIT', 'MONEY_MARKET', false, false),
  (4::BIGINT, 'COMMODITY_FORWARD', 'COMMODITY', true, true)
) v(instrument_key, instrument_type, instrument_class, is_derivative, clearing_eligible)
"""

DIM_INSTRUMENT = f"""{_W}, di AS ({_INSTRUMENTS})
SELECT * FROM di WHERE instrument_type IN (SELECT instrument_type FROM clean)
"""

_DIM_DATE = """dd AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date FROM (
    SELECT trade_date AS full_date FROM clean UNION SELECT value_date FROM clean UNION SELECT maturity_date FROM clean
  ) WHERE full_date IS NOT NULL
)"""

DIM_DATE = f"""{_W}, {_DIM_DATE}
SELECT date_key, full_date, year(full_date)::BIGINT AS year, quarter(full_date)::BIGINT AS quarter,
       month(full_date)::BIGINT AS month, strftime(full_date, '%B') AS month_name,
       weekofyear(full_date)::BIGINT AS week, strftime(full_date, '%A') AS day_of_week,
       isodow(full_date) <= 5 AS is_business_day
FROM dd
"""

_DIM_CURRENCY = """dc AS (
  SELECT row_number() OVER (ORDER BY code) AS currency_key, code FROM (
    SELECT base_currency AS code FROM clean UNION SELECT quote_currency FROM clean UNION SELECT notional_currency FROM clean
  ) WHERE code IS NOT NULL
)"""

DIM_CURRENCY = f"""{_W}, {_DIM_CURRENCY}
SELECT currency_key, code AS currency_code, code AS currency_name,
       CASE WHEN code IN ('EUR', 'GBP', 'CHF') THEN 'Europe' WHEN code = 'USD' THEN 'North America' ELSE 'Asia' END AS region
FROM dc
"""

_FACT = f"""dcp AS ({DIM_COUNTERPARTY}),
di AS (SELECT * FROM ({_INSTRUMENTS}) WHERE instrument_type IN (SELECT instrument_type FROM clean)),
{_DIM_DATE},
{_DIM_CURRENCY},
f AS (
  SELECT c.trade_id, coalesce(td.date_key, 0) AS trade_date_key, coalesce(vd.date_key, 0) AS value_date_key,
         coalesce(dcp.counterparty_key, 0) AS counterparty_key, coalesce(di.instrument_key, 0) AS instrument_key,
         coalesce(dc.currency_key, 0) AS currency_key, c.notional_amount,
         {parse_money('c.notional_amount')} AS notional_amount_eur, c.buy_sell, c.status, c.trade_repository_ref,
         c.clearing_eligible, TIMESTAMP '2026-01-01 00:00:00' AS load_timestamp, c.booking_timestamp
  FROM clean c
  LEFT JOIN dcp ON c.counterparty_id = dcp.counterparty_id
  LEFT JOIN di ON c.instrument_type = di.instrument_type
  LEFT JOIN dd td ON c.trade_date = td.full_date
  LEFT JOIN dd vd ON c.value_date = vd.full_date
  LEFT JOIN dc ON c.notional_currency = dc.code
),
fact AS (
  SELECT row_number() OVER (ORDER BY booking_timestamp DESC NULLS LAST, trade_id ASC NULLS LAST, counterparty_key)
           AS transaction_key, *
  FROM f
)"""

FACT_TRANSACTIONS = f"""{_W}, {_FACT}
SELECT transaction_key, trade_id, trade_date_key, value_date_key, counterparty_key, instrument_key, currency_key,
       notional_amount, notional_amount_eur, buy_sell, status, trade_repository_ref, clearing_eligible, load_timestamp
FROM fact
"""

FACT_NOTIONAL_BY_MONTH_INSTRUMENT = f"""{_W}, {_FACT}
SELECT year(dd.full_date)::BIGINT AS year, month(dd.full_date)::BIGINT AS month, di2.instrument_class,
       count(*) AS trades, CAST(sum(fact.notional_amount_eur) AS DECIMAL(24,6)) AS notional_eur,
       CAST(sum(fact.notional_amount_eur) FILTER (WHERE fact.status = 'ACTIVE') AS DECIMAL(24,6)) AS active_notional_eur
FROM fact LEFT JOIN dd ON fact.trade_date_key = dd.date_key
LEFT JOIN di di2 ON fact.instrument_key = di2.instrument_key
GROUP BY 1, 2, 3
"""

FACT_NOTIONAL_BY_REGION = f"""{_W}, {_FACT}
SELECT CASE WHEN dc.code IS NULL THEN NULL WHEN dc.code IN ('EUR', 'GBP', 'CHF') THEN 'Europe'
            WHEN dc.code = 'USD' THEN 'North America' ELSE 'Asia' END AS region,
       fact.status, count(*) AS trades, CAST(sum(fact.notional_amount_eur) AS DECIMAL(24,6)) AS notional_eur
FROM fact LEFT JOIN dc ON fact.currency_key = dc.currency_key
GROUP BY 1, 2
"""
