SELECT fire_id, factor, cells.row_idx // factor AS row_idx, cells.col_idx // factor AS col_idx,
       count(*) AS valid_cells, avg(value) AS mean_dnbr
FROM (SELECT *, unnest([2, 4, 8, 16, 32]) AS factor FROM ${listed_cells} WHERE layer = 'dnbr' AND value IS NOT NULL) AS cells
GROUP BY ALL
