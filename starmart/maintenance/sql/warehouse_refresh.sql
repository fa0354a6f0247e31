-- uses: warehouse_rows, warehouse_rows_after_changes, warehouse_build
WITH added AS (FROM warehouse_rows_after_changes EXCEPT ALL FROM warehouse_rows),
removed AS (FROM warehouse_rows EXCEPT ALL FROM warehouse_rows_after_changes)
SELECT
    name AS table_name,
    (SELECT count(*) FROM warehouse_rows r WHERE r.table_name = name) AS rows_before,
    (SELECT count(*) FROM warehouse_rows_after_changes r WHERE r.table_name = name) AS rows_after,
    (SELECT count(*) FROM added r WHERE r.table_name = name) AS rows_added,
    (SELECT count(*) FROM removed r WHERE r.table_name = name) AS rows_removed
FROM (SELECT table_name AS name FROM warehouse_build)
