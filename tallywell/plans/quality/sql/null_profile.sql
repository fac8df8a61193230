-- Missing values per column of the file exports.
WITH texts AS (
    SELECT 'visits' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM visits)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'purchases', * FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ad_costs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ad_costs)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'mobile_events', * FROM (SELECT COLUMNS(*)::VARCHAR FROM mobile_events)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'mobile_sources', * FROM (SELECT COLUMNS(*)::VARCHAR FROM mobile_sources)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'games', * FROM (SELECT COLUMNS(*)::VARCHAR FROM games)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'listings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM listings)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
cells AS (
    SELECT table_name, column_name, data_type,
           value IS NULL OR (data_type = 'DOUBLE' AND value LIKE '%nan') AS is_missing
    FROM texts JOIN information_schema.columns USING (table_name, column_name))
SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type,
       count(*) FILTER (NOT is_missing) AS filled_rows, count(*) FILTER (is_missing) AS null_rows,
       round_even(1000 * null_rows / count(*), 0) / 10 AS null_pct
FROM cells GROUP BY 1, 2, 3
