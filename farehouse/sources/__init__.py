"""Readers for external sources: monthly trip files, the zone lookup and raw tables."""
