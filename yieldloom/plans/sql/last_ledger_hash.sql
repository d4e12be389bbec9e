SELECT feed, batch_id, nullif(data_hash, '') AS last_hash
FROM batch_ledger
WHERE row_id IN (SELECT max(row_id) FROM batch_ledger GROUP BY feed)
