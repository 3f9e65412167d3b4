"""Column expressions for UTC timestamps, pair symbols and strict string parsing."""
