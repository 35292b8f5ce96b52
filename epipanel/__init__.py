"""Surveillance-feed pipelines on Spark: country-day panels, weekly illness records and patient estimates."""
