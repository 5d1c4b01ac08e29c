-- Bookings with a null mandatory field, as loaded (only SQL NULL counts).
SELECT trade_id, 'NULL_MANDATORY_FIELD' AS failure_type
FROM {transactions}
WHERE trade_id IS NULL
   OR trade_date IS NULL
   OR counterparty_id IS NULL
   OR notional_amount IS NULL
   OR instrument_type IS NULL
