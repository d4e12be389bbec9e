WITH marked AS (
  SELECT lower(contract_address) AS address, fee, unstaking_time, created_at, batch_id, row_id,
         (fee, unstaking_time) IS DISTINCT FROM
           lag((fee, unstaking_time)) OVER (PARTITION BY address ORDER BY created_at, batch_id, row_id) AS starts
  FROM staking_assets
  WHERE contract_address <> ''
),
numbered AS (
  SELECT *, (sum(starts::INT) OVER (PARTITION BY address ORDER BY created_at, batch_id, row_id))::INT AS version
  FROM marked
)
SELECT address AS contract_address, version, fee, unstaking_time, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY address ORDER BY version) AS valid_to,
       count(DISTINCT batch_id) AS n_batches
FROM numbered
GROUP BY address, version, fee, unstaking_time
