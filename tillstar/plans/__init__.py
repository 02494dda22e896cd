"""Whole jobs: the daily warehouse load, backfills, and reports."""
