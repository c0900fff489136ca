"""Column expressions for timestamps, amounts, JSON lines and deterministic random values."""
