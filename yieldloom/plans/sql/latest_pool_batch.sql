SELECT * FROM pool_metrics
WHERE batch_id = (SELECT batch_id FROM pool_metrics ORDER BY created_at DESC, batch_id DESC LIMIT 1)
