WITH batches AS (
  SELECT feed, batch_id FROM batch_ledger WHERE feed IN ('staking', 'prices')
  UNION SELECT 'staking', batch_id FROM site_metrics
  UNION SELECT 'staking', batch_id FROM staking_assets
  UNION SELECT 'prices', batch_id FROM asset_prices
),
counted AS (
  SELECT feed, batch_id,
         (SELECT count(*) FROM batch_ledger t WHERE t.batch_id = b.batch_id AND t.feed = b.feed) AS ledger_rows,
         (SELECT count(*) FROM site_metrics t WHERE t.batch_id = b.batch_id AND b.feed = 'staking') AS site_rows,
         (SELECT count(*) FROM staking_assets t WHERE t.batch_id = b.batch_id AND b.feed = 'staking') AS staking_rows,
         (SELECT count(*) FROM asset_prices t WHERE t.batch_id = b.batch_id AND b.feed = 'prices') AS price_rows
  FROM batches b
)
SELECT *,
       CASE WHEN ledger_rows = 0 THEN 'unledgered'
            WHEN greatest(site_rows, staking_rows, price_rows) = 0 THEN 'empty'
            WHEN feed = 'staking' AND least(site_rows, staking_rows) = 0 THEN 'one_sided'
            WHEN ledger_rows > 1 THEN 'entered_twice'
            ELSE 'complete'
       END AS state
FROM counted
