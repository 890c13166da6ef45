-- The ids that some label row marks as having had a debris flow.
SELECT huc_id FROM basin_labels WHERE debris_flow = 1 AND huc_id IS NOT NULL
