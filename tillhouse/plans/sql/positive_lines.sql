-- Parquet statistics leave out NaN, so the comparison must not reach the scan.
SELECT * FROM raw_order_items WHERE coalesce(price > 0 AND qty > 0, false)
