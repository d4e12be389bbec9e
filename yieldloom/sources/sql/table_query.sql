SELECT symbol, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches, max(total_apr) AS max_apr
FROM asset_yields
WHERE created_at >= TIMESTAMPTZ '2025-03-05 00:00:00+00' AND isfinite(total_apr) AND total_apr >= 5
  AND symbol <> 'x'' OR ''1''=''1' AND asset_id IN (SELECT asset_id FROM asset_prices)
GROUP BY symbol
