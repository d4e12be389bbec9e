WITH positions AS {{typed_positions}},
exports AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place FROM (SELECT DISTINCT batch_id FROM positions)
),
placed AS (
  SELECT place, pool_id, position_id, exact_size, true AS present FROM positions JOIN exports USING (batch_id)
),
compared AS (
  SELECT place, pool_id, position_id, if(earlier.present, earlier.exact_size, 0) AS old_liquidity,
         if(later.present, later.exact_size, 0) AS new_liquidity
  FROM (SELECT * REPLACE (place + 1 AS place) FROM placed) earlier
  FULL JOIN placed later USING (place, pool_id, position_id)
)
SELECT batch_id, pool_id, position_id,
       CASE WHEN old_liquidity = 0 THEN 'opened' WHEN new_liquidity = 0 THEN 'closed'
            WHEN new_liquidity > old_liquidity THEN 'increased' ELSE 'decreased' END AS change,
       old_liquidity, new_liquidity
FROM compared JOIN exports USING (place)
WHERE place > 1 AND old_liquidity <> new_liquidity
