WITH usable AS (SELECT * FROM asset_prices WHERE asset_id IS NOT NULL AND isfinite(price_usdt) AND price_usdt > 0)
SELECT row_id, asset_id, batch_id, lag(price_usdt) OVER (PARTITION BY asset_id ORDER BY row_id) AS previous_price,
       price_usdt, price_usdt / previous_price AS ratio
FROM usable p
WHERE NOT EXISTS (FROM usable e WHERE e.asset_id = p.asset_id AND e.row_id < p.row_id AND e.batch_id >= p.batch_id)
QUALIFY ratio > 1.1::DOUBLE OR ratio < 0.9::DOUBLE
