WITH batches AS (
  SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch_id
  FROM (SELECT DISTINCT batch_id FROM asset_yields)
),
assets AS (
  SELECT batch_id AS seen_in, asset_id, total_apr,
         (symbol, farm_apr, pool_apr, total_apr, tvl_usd, volume_usd) AS content
  FROM {{finite_yields}}
  WHERE asset_id IS NOT NULL
  QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_id, asset_id)
),
earlier AS (SELECT * FROM batches JOIN assets ON seen_in = previous_batch_id),
later AS (SELECT * FROM batches JOIN assets ON seen_in = batch_id WHERE previous_batch_id IS NOT NULL)
SELECT batch_id, asset_id, previous_batch_id,
       CASE WHEN earlier.seen_in IS NULL THEN 'added' WHEN later.seen_in IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.total_apr AS old_total_apr, later.total_apr AS new_total_apr
FROM earlier FULL JOIN later USING (batch_id, previous_batch_id, asset_id)
WHERE earlier.content IS DISTINCT FROM later.content
