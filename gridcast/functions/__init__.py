"""Column expressions: text parsing, the settlement clock and calendar parts."""
