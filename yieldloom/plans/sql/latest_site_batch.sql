SELECT * FROM site_metrics
WHERE batch_id = (SELECT batch_id FROM site_metrics ORDER BY created_at DESC, batch_id DESC LIMIT 1)
