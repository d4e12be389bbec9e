SELECT pool_id, position_id, length(trail) AS n_observed, length(replace(trail, 'o', '')) AS n_in_range,
       n_in_range / n_observed AS in_range_share, length(regexp_extract_all(trail, 'io')) AS n_exits,
       trail LIKE '%i' AS last_in_range
FROM (
  SELECT pool_id, position_id,
         string_agg(if(pool_tick >= low_tick AND pool_tick < high_tick, 'i', 'o'), '' ORDER BY batch_id) AS trail
  FROM {{typed_positions}}
  WHERE size > 0 AND low_tick IS NOT NULL AND pool_tick IS NOT NULL
  GROUP BY pool_id, position_id
)
