"""Detect and resolve plays with missing or ambiguous catalog matches."""
