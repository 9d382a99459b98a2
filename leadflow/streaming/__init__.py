"""Incremental versions of the loads and reports."""
