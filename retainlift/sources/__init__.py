"""Readers and writers for raw extracts, the mart and scored tables."""
