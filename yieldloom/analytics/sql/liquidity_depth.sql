WITH ranges AS (SELECT * FROM {{typed_positions}} WHERE exact_size > 0 AND low_tick < high_tick),
bounds AS (SELECT DISTINCT batch_id, pool_id, unnest([low_tick, high_tick]) AS tick FROM ranges)
SELECT b.batch_id, b.pool_id, tick, lead(tick) OVER (PARTITION BY b.batch_id, b.pool_id ORDER BY tick) AS next_tick,
       count(position_id) AS n_positions,
       TRY_CAST(coalesce(sum(exact_size::VARCHAR::BIGNUM)::VARCHAR, '0') AS DECIMAL(38, 0)) AS active_liquidity
FROM bounds b
LEFT JOIN ranges r ON r.batch_id = b.batch_id AND r.pool_id = b.pool_id AND tick >= low_tick AND tick < high_tick
GROUP BY b.batch_id, b.pool_id, tick
