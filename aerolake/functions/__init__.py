"""Column expressions, helpers for the SQL statements of results, and small numeric routines."""
