"""Typed readers for the raw inputs and the fetch operator."""
