"""Column expressions: dates, surrogate keys, URLs and JSON fields."""
