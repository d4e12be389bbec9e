WITH reports AS {{standing_pool_hours}}
SELECT r.pool_id, r.period_start, m.period_start AS matched_start,
       m.volume_usd AS volume_usd_24h_ago, r.volume_usd - m.volume_usd AS volume_usd_24h,
       m.fees_usd AS fees_usd_24h_ago, r.fees_usd - m.fees_usd AS fees_usd_24h
FROM reports r
LEFT JOIN reports m ON m.pool_id = r.pool_id
  AND m.period_start BETWEEN r.period_start - INTERVAL 25 HOURS AND r.period_start - INTERVAL 23 HOURS
QUALIFY row_number() OVER (PARTITION BY r.pool_id, r.period_start ORDER BY m.period_start DESC) = 1
