"""Outputs: keyed tables with whole-row upserts, search-index documents and quarantine folders."""
