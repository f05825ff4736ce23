WITH $layers
SELECT table_name, 'ok' AS status, b.row_count AS rows_in, s.row_count, s.money_total::DECIMAL(20, 2) AS money_total
FROM table_totals b JOIN table_totals s USING (table_name)
WHERE b.layer = 'bronze' AND s.layer = 'silver'
