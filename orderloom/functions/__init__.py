"""Column expressions for parsing dirty text. Invalid input returns null instead of raising an error."""
