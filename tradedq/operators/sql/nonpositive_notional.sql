-- Bookings whose numeric notional is zero or negative; non-numbers never match.
SELECT trade_id, notional_amount, 'NEGATIVE_NOTIONAL' AS failure_type
FROM {transactions}
WHERE notional_value <= 0
