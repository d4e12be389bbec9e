WITH best AS (
  SELECT * FROM {{unified_yields}}
  WHERE apy IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY chain, symbol, token1_symbol ORDER BY apy DESC, row_id) = 1
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY apy DESC, row_id) AS place FROM best)
SELECT chain, place::INT AS chain_rank, (row_number() OVER (ORDER BY apy DESC, chain, row_id))::INT AS overall_rank,
       row_id, symbol, token1_symbol, apy, tvl, price
FROM ranked
WHERE place <= 10
