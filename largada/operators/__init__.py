"""Reusable DataFrame transformations for the jobs, streams and reports."""
