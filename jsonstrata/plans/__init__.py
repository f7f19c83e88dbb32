"""The lakehouse's tables and jobs, composed from the generic operators."""
