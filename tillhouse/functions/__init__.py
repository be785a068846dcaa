"""Column expressions for text, lenient parsing, record splitting, dates and number formatting."""
