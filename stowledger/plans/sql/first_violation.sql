-- The first failure of the inventory's rows taken as a batch.
-- uses: inventory_violations
(SELECT fileset_id, rule FROM inventory_violations ORDER BY fileset_id, rule_order LIMIT 1)
UNION ALL
SELECT NULL, 'empty_batch' WHERE NOT EXISTS (FROM fileset_inventory)
