"""Readers, writers and schemas at the edges of the package."""
