-- The row rules that the snapshot breaks. Its counts and lists are valid by construction.
-- uses: sized_filesets
SELECT fileset_id, 1 AS rule_order, 'negative_size' AS rule FROM sized_filesets WHERE total_bytes < 0
