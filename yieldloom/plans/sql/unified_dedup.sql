SELECT row_id, source, batch_id, symbol, count(*) OVER same AS copies,
       min(inserted_at) OVER same AS first_inserted_at, max(inserted_at) OVER same AS last_inserted_at
FROM legacy_yields
WINDOW same AS (PARTITION BY source, batch_id, symbol, farm_apy, pool_apy, apy, tvl, volume, tx, created_at)
QUALIFY row_id = min(row_id) OVER same
