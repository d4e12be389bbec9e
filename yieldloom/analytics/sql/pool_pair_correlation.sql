WITH hourly AS {{hourly_symbol_prices}},
returns AS (
  SELECT later.price_key, later.hour, ln(later.price_usdt / earlier.price_usdt) AS change
  FROM hourly later JOIN hourly earlier ON earlier.price_key = later.price_key AND earlier.hour = later.hour - 1
),
pairs AS (
  SELECT * FROM (
    SELECT lower(symbol) AS symbol_a, lower(token1_symbol) AS symbol_b FROM pool_metrics
    UNION SELECT lower(token1_symbol), lower(symbol) FROM pool_metrics
  )
  WHERE symbol_a <> '' AND symbol_a < symbol_b
),
shared AS (
  SELECT symbol_a, symbol_b, a.change AS x, b.change AS y
  FROM pairs JOIN returns a ON a.price_key = symbol_a JOIN returns b ON b.price_key = symbol_b AND b.hour = a.hour
)
SELECT symbol_a, symbol_b, count(x) AS n_hours,
       if(n_hours >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs LEFT JOIN shared USING (symbol_a, symbol_b)
GROUP BY symbol_a, symbol_b
