"""Reusable relational building blocks for the jobs in ``biblink.plans``."""
