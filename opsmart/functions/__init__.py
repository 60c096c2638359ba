"""Column expressions and business rules shared by every layer."""
