SELECT as_of, fact_table, row_id, batch_id, symbol, created_at, day
FROM (SELECT *, CAST(min(created_at) OVER (PARTITION BY fact_table, batch_id) AS DATE) AS day FROM {{fact_stamps}})
JOIN (SELECT unnest(['2025-03-05 00:00:00Z', '2025-03-08 01:00:00Z', '2025-03-10 00:00:00Z'])::TIMESTAMPTZ AS as_of)
  ON created_at <= as_of
QUALIFY batch_id = first(batch_id) OVER (PARTITION BY as_of, fact_table ORDER BY created_at DESC, batch_id DESC)
