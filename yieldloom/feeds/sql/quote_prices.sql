SELECT * FROM (
  SELECT batch_id, asset_id,
         CASE WHEN asset_id = '10' THEN 1
              WHEN failure IS NULL AND regexp_full_match(amount_out, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(amount_out AS DOUBLE) / 1e6
         END AS price,
         quoted_at
  FROM swap_quotes
  QUALIFY row_number() OVER (PARTITION BY batch_id, asset_id ORDER BY quote_id DESC) = 1
)
WHERE isfinite(price) AND price > 0
