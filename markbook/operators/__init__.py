"""Relational operators over the gradebook: reports, analytics, journals and batch changes."""
