-- The valid elevation cells.
SELECT * FROM ${listed_cells} WHERE layer = 'dem' AND value IS NOT NULL
