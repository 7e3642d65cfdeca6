"""Column expressions: mark decoding, display formatting, JSON field typing, password hashing."""
