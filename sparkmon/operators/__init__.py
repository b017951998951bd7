"""DataFrame-to-DataFrame operators. They reference no named tables and persist only intermediate results."""
