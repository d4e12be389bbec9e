SELECT pool_id, timezone('UTC', period_start)::DATE AS day, count(*) AS n_hours,
       sum(if(volume_usd < volume_before / 2, volume_usd, coalesce(volume_usd - volume_before, 0))) AS volume_usd,
       sum(if(fees_usd < fees_before / 2, fees_usd, coalesce(fees_usd - fees_before, 0))) AS fees_usd,
       count(*) FILTER (volume_usd < volume_before / 2) AS n_restarts
FROM (
  SELECT *, lag(volume_usd) OVER pool AS volume_before, lag(fees_usd) OVER pool AS fees_before
  FROM {{standing_pool_hours}}
  WHERE volume_usd IS NOT NULL AND fees_usd IS NOT NULL
  WINDOW pool AS (PARTITION BY pool_id ORDER BY period_start)
)
GROUP BY pool_id, day
