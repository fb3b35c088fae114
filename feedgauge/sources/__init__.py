"""Input table definitions and output tables that support idempotent writes."""
