SELECT asset_id, if(symbol IN ('', 'N/A'), NULL, symbol) AS symbol,
       count(*) OVER (PARTITION BY asset_id) AS n_lines, TRY_CAST(asset_id AS BIGINT) < 30 AS below_bound
FROM asset_registry
WHERE regexp_full_match(asset_id, '[0-9]{1,18}')
QUALIFY line_no = max(line_no) OVER (PARTITION BY asset_id)
