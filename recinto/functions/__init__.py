"""Column expressions: text cleaning, codes, labels, dates and paths."""
