WITH RECURSIVE pairs AS (SELECT lower(token0_id) AS a, lower(token1_id) AS b, liquidity FROM {{latest_pool_batch}}),
sides AS (SELECT a, b, liquidity FROM pairs UNION SELECT b, a, liquidity FROM pairs),
reach(token_id, reached) AS (
  SELECT a, a FROM sides WHERE a IS NOT NULL
  UNION
  SELECT token_id, b FROM reach JOIN sides ON a = reached WHERE b IS NOT NULL AND isfinite(liquidity) AND liquidity > 0
)
SELECT token_id, min(reached) AS component, count(DISTINCT reached) AS component_size FROM reach GROUP BY token_id
