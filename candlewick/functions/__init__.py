"""Column expressions: typed JSON fields and ordered per-key scans."""
