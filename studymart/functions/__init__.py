"""Column expressions for registry text: lists, partial dates and CSV records."""
