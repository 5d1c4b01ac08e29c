-- Each trade ID (nulls as one group) that appears more than once, with its count.
SELECT trade_id, count(*) AS occurrence_count
FROM {transactions}
GROUP BY trade_id
HAVING count(*) > 1
