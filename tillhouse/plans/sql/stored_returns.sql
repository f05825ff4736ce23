SELECT * FROM raw_returns
