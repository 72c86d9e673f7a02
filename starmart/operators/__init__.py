"""Generic warehouse operators that work on any table: keys, cubes, checks."""
