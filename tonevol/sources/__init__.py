"""Readers for raw feeds and panels, and writers for job outputs."""
