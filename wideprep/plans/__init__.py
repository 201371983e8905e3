"""End-to-end jobs and named queries."""
