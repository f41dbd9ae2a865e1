"""Column functions: scoring, rounding, text matching, JSON lists, casing and periods."""
