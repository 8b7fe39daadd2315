-- The names of the row rules that each inventory row breaks.
-- uses: inventory_violations
SELECT fileset_id, rule FROM inventory_violations
