"""Readers, writers and tables that persist across jobs."""
