"""Data quality reports for the feeds: issues, their impact and who can fix them."""
