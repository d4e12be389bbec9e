WITH points AS (
  SELECT lower(contract_address) AS address, created_at, ln(exchange_ratio::DOUBLE) AS level, apr
  FROM staking_assets
  WHERE contract_address <> '' AND exchange_ratio > 0
  QUALIFY row_id = max(row_id) OVER (PARTITION BY address, batch_id)
),
aged AS (
  SELECT *, (epoch(created_at) - max(epoch(created_at)) OVER (PARTITION BY address)) / (365 * 86400) AS years
  FROM points
)
SELECT address AS contract_address, count(*) AS n_points, 100 * regr_slope(level, years) AS realised_apr,
       exp(regr_intercept(level, years)) AS fitted_ratio, avg(apr::DOUBLE) AS stated_apr
FROM aged
GROUP BY address
HAVING count(DISTINCT created_at) >= 3
