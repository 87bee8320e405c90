"""Readers for the stored tables and the line feeds, and seeded generators."""
