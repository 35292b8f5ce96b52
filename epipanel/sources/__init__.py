"""Inputs: stored tables, header-bound CSV files, dated snapshots and weekly feed payloads."""
