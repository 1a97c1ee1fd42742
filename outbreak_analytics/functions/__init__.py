"""Column expressions: text cleaning, update-time parsing, epidemic metrics."""
