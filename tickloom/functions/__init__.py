"""Column expressions for feed parsing, UTC date and time arithmetic, and safe numeric calculations."""
