"""Column expressions for exact monetary arithmetic, strict parsing, UTC timestamps and CSV cells."""
