"""Column expressions and value lists shared by the analyses."""
