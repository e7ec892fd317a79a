"""Column expressions for prices, times, JSON values and text."""
