SELECT
    column_name,
    rows_checked,
    rows_checked - filled AS failing_rows,
    rows_checked = filled AS passed
FROM (SELECT count(*) AS rows_checked, count(COLUMNS(*)) AS "\0" FROM warehouse_deeds)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE rows_checked)))
