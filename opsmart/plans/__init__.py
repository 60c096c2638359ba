"""Whole jobs and per-query entry points over a folder of feed tables."""
