"""Jobs over a folder of tables: loads, checks, exports and reports."""
