"""Bronze-to-silver transformations and silver exports for downstream consumers."""
