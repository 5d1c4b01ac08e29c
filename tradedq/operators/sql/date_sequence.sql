-- One row per booking and broken date condition; dates stay text and compare by code point.
SELECT trade_id, trade_date, value_date, maturity_date, failure_type
FROM {transactions}
LATERAL VIEW explode(
  array_compact(array(
    CASE WHEN value_date < trade_date THEN 'VALUE_DATE_BEFORE_TRADE_DATE' END,
    CASE WHEN instrument_type IN ('FX_FORWARD', 'INTEREST_RATE_SWAP', 'COMMODITY_FORWARD')
              AND maturity_date <= value_date THEN 'MATURITY_DATE_BEFORE_VALUE_DATE' END
  ))
) failures AS failure_type
