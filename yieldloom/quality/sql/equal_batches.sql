SELECT batch_id, n_rows, min(batch_id) OVER (PARTITION BY content) AS same_as FROM {{yield_batch_contents}}
