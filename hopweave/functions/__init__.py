"""Column expressions for report formatting, UTC date arithmetic and weighted sums."""
