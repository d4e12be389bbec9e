SELECT batch_id, position_id, lower(pool_id) AS pool_id, tick_lower, tick_upper, pool_tick,
       token0.decimals AS decimals0, token1.decimals AS decimals1,
       if(regexp_full_match(liquidity, '[0-9]{1,38}'), TRY_CAST(liquidity AS DECIMAL(38, 0)), NULL) AS exact_size,
       if(regexp_full_match(liquidity, number) AND isfinite(TRY_CAST(liquidity AS DOUBLE)),
          TRY_CAST(liquidity AS DOUBLE), NULL) AS size,
       if(regexp_full_match(sqrt_price, number) AND isfinite(TRY_CAST(sqrt_price AS DOUBLE)),
          TRY_CAST(sqrt_price AS DOUBLE) / pow(2, 96), NULL) AS root_price,
       if(tick_lower <= tick_upper, tick_lower, if(tick_lower > tick_upper, tick_upper, NULL)) AS low_tick,
       if(low_tick = tick_lower, tick_upper, if(low_tick = tick_upper, tick_lower, NULL)) AS high_tick,
       sqrt(pow(1.0001, low_tick)) AS low, sqrt(pow(1.0001, high_tick)) AS high
FROM (SELECT DISTINCT *, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*' AS number FROM pool_positions)
