SELECT fact_table, batch_id, count(*) AS n_rows, count(*) FILTER (lowest < 0) AS n_failing,
       min(row_id) FILTER (lowest < 0) AS first_failing_row_id, n_failing = 0 AS accepted
FROM (
  SELECT 'asset_prices' AS fact_table, batch_id, row_id, price_usdt AS lowest FROM asset_prices
  UNION ALL
  SELECT 'asset_yields', batch_id, row_id, least(farm_apr, pool_apr, total_apr, tvl_usd, volume_usd) FROM asset_yields
)
GROUP BY fact_table, batch_id
