"""The analyses, one function per result, grouped by subject."""
