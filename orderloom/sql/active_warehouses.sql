SELECT * FROM warehouses WHERE is_delete IS DISTINCT FROM 1 AND is_blockup IS DISTINCT FROM 1
