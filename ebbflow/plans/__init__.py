"""Whole queries composed from the operators: Q5 and its variants, reports,
data-quality checks, views over time and the text-feed jobs."""
