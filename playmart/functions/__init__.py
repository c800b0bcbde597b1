"""Column expressions for timestamps, text, and casting raw strings to declared types."""
