"""Data quality checks on the input and stop lists that explain what reports include and exclude."""
