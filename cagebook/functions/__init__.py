"""Column expressions that parse manually entered values. None of them raises on invalid input."""
