"""Reports and data quality checks for a city's tree inventory, stored as semicolon-delimited text."""
