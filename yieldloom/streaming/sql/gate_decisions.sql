WITH offers AS (
  SELECT *, EXISTS (
    FROM batch_ledger e WHERE e.feed = o.feed AND e.row_id < o.row_id AND e.batch_id >= o.batch_id
  ) AS is_late
  FROM batch_ledger o
)
SELECT row_id, feed, batch_id,
       CASE WHEN is_late THEN 'late'
            WHEN nullif(data_hash, '') = lag(data_hash) OVER (PARTITION BY feed, is_late ORDER BY row_id) THEN 'skipped'
            ELSE 'stored'
       END AS decision
FROM offers
