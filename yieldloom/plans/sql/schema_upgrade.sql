SELECT row_id, source, 'hydration' AS chain, batch_id, symbol,
       TRY_CAST(
         regexp_extract(
           translate(COLUMNS(['farm_apy', 'pool_apy', 'apy', 'tvl', 'volume']), ',%', ''),
           '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
         ) AS DECIMAL(38, 18)
       ),
       tx, NULL::DECIMAL(38, 18) AS price, created_at, inserted_at
FROM legacy_yields
