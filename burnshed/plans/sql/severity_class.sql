SELECT fire_id, row_idx, col_idx, value AS dnbr,
       coalesce(code, 0)::TINYINT AS severity_code,
       coalesce(name, 'unburned') AS severity_name
FROM ${listed_cells} LEFT JOIN ${severity_ranges} ON value >= low AND value < high
WHERE layer = 'dnbr'
