SELECT batch_id, count(*) AS n_rows,
       list((asset_id, symbol, farm_apr, pool_apr, total_apr, tvl_usd, volume_usd) ORDER BY row_id) AS content
FROM {{finite_yields}}
GROUP BY batch_id
