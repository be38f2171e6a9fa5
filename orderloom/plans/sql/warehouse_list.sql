-- uses: active_warehouses
SELECT warehouse_code, warehouse_name, warehouse_id, coalesce(warehouse_code, '') <> '' AS has_code
FROM active_warehouses
