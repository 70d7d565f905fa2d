"""Data-quality reports: what cleaning changes, what it drops and what it cannot fix."""
