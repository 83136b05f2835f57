"""End-to-end jobs and the per-query entry functions."""
