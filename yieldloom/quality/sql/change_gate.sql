SELECT row_id, batch_id, asset_id, symbol, total_apr
FROM {{finite_yields}}
WHERE batch_id IN (
  SELECT batch_id FROM {{equal_batches}} QUALIFY same_as IS DISTINCT FROM lag(same_as) OVER (ORDER BY batch_id)
)
