"""Column expressions for date and time arithmetic, text, money, delimited lines and XML."""
