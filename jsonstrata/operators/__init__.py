"""Reusable DataFrame -> DataFrame operators, free of domain names."""
