SELECT batch_id, position_id, pool_id,
       if(isfinite(held0) AND isfinite(held1), held0, NULL) AS amount_token0,
       if(isfinite(held0) AND isfinite(held1), held1, NULL) AS amount_token1
FROM (
  SELECT *, CASE WHEN root_price < low THEN low WHEN root_price > high THEN high ELSE root_price END AS p,
         size * (high - p) / (p * high) / pow(10, decimals0) AS held0, size * (p - low) / pow(10, decimals1) AS held1
  FROM {{typed_positions}}
  WHERE size > 0
)
