WITH staked AS (
  SELECT lower(symbol) AS price_key, floor(epoch(created_at) / 3600)::BIGINT AS hour, price
  FROM staking_assets
  WHERE symbol <> '' AND price > 0
  QUALIFY row_number() OVER (PARTITION BY price_key, hour ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
),
gaps AS (
  SELECT price_key, hour, abs(max(price)::DOUBLE / max(price_usdt) - 1) AS gap
  FROM (SELECT * FROM staked UNION ALL BY NAME SELECT * FROM {{hourly_symbol_prices}})
  GROUP BY price_key, hour
  HAVING count(*) = 2
)
SELECT price_key, count(*) AS n_hours, avg(gap) AS mean_gap, max(gap) AS max_gap,
       count(*) FILTER (gap > 0.05) AS n_wide, to_timestamp(first(hour ORDER BY gap DESC, hour) * 3600) AS worst_hour
FROM gaps
GROUP BY price_key
