-- Every valid elevation cell with its eight neighbours, clockwise from north; `beside` is null for a missing one.
WITH dem AS ${elevations},
steps AS (
    SELECT *, unnest(range(8)) AS turn,
           unnest([-1, -1, 0, 1, 1, 1, 0, -1]) AS south,
           unnest([0, 1, 1, 1, 0, -1, -1, -1]) AS east,
           unnest([64, 128, 1, 2, 4, 8, 16, 32]) AS code
    FROM dem
)
SELECT steps.*, dem.value AS beside
FROM steps
LEFT JOIN dem ON dem.fire_id = steps.fire_id AND dem.row_idx = steps.row_idx + south AND dem.col_idx = steps.col_idx + east
