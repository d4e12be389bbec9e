SELECT lower(pool_id) AS pool_id, period_start, record_id, if(isfinite(volume_usd), volume_usd, NULL) AS volume_usd,
       if(isfinite(fees_usd), fees_usd, NULL) AS fees_usd, received_at
FROM pool_hours
QUALIFY row_number() OVER (PARTITION BY lower(pool_id), period_start ORDER BY record_id DESC) = 1
