WITH positions AS {{typed_positions}},
active AS (
  SELECT batch_id, pool_id, size, low, high, first_value(root_price) OVER pool AS c,
         first_value(decimals0) OVER pool AS d0, first_value(decimals1) OVER pool AS d1
  FROM positions
  WHERE size > 0 AND low IS NOT NULL
  WINDOW pool AS (PARTITION BY batch_id, pool_id ORDER BY position_id)
),
held AS (
  SELECT *, if(c + d0 + d1 IS NULL, NULL, least(greatest(c, low), high)) AS p FROM active
)
SELECT batch_id, pool_id, count(size) AS n_active,
       coalesce(sum(size * (high - p) / (p * high) / pow(10, d0)), 0) AS amount_token0,
       coalesce(sum(size * (p - low) / pow(10, d1)), 0) AS amount_token1
FROM (SELECT DISTINCT batch_id, pool_id FROM positions) LEFT JOIN held USING (batch_id, pool_id)
GROUP BY batch_id, pool_id
