"""Pipelines, jobs, replays and reports, each a function of (spark, tables_dir)."""
