"""The housing warehouse: import, star schema, cube queries, reports and checks."""
