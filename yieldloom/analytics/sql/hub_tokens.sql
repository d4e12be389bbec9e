SELECT symbol, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT lower(unnest([token0.symbol, token1.symbol])) AS symbol FROM pool_positions)
WHERE symbol IS NOT NULL
GROUP BY symbol
QUALIFY mentions >= 0.01 * total_mentions
