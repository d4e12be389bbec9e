SELECT batch_id, position_id, pool_id, pool_rank::INT AS pool_rank,
       (row_number() OVER (PARTITION BY batch_id, pool_id ORDER BY position_id))::INT AS position_rank,
       count(*) OVER (PARTITION BY batch_id, pool_id) AS n_active
FROM (SELECT *, dense_rank() OVER (PARTITION BY batch_id ORDER BY pool_id) AS pool_rank FROM {{typed_positions}})
WHERE size > 0 AND pool_rank <= 55
QUALIFY position_rank <= 1000
