WITH hourly AS (
  SELECT asset_id, floor(epoch(created_at) / 3600)::BIGINT AS hour, total_apr
  FROM asset_yields
  WHERE asset_id IS NOT NULL AND isfinite(total_apr)
  QUALIFY row_number() OVER (PARTITION BY asset_id, hour ORDER BY created_at DESC, batch_id DESC, row_id DESC) = 1
)
SELECT h.asset_id, to_timestamp(h.hour * 3600) AS hour_start, h.total_apr AS actual_apr,
       max(e.total_apr) FILTER (e.hour = h.hour - 1) AS previous_apr,
       (previous_apr + avg(e.total_apr)) / 2 AS baseline_apr
FROM hourly h JOIN hourly e ON e.asset_id = h.asset_id AND e.hour BETWEEN h.hour - 24 AND h.hour - 1
WHERE h.hour // 24 = (SELECT max(hour) // 24 FROM hourly)
GROUP BY h.asset_id, h.hour, h.total_apr
HAVING previous_apr IS NOT NULL
