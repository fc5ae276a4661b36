"""Generic DataFrame operators that take column names and have no rental or message logic."""
