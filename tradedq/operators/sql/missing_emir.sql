-- ACTIVE bookings whose trade repository reference is null or exactly empty.
SELECT trade_id, trade_date, instrument_type, 'MISSING_EMIR_REFERENCE' AS failure_type
FROM {transactions}
WHERE status = 'ACTIVE'
  AND (trade_repository_ref IS NULL OR trade_repository_ref = '')
