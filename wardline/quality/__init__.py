"""Data quality checks, profiling and audits for bronze data. They report issues and never fail a job."""
