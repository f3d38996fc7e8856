"""Structured Streaming forms of the hourly KPIs and the grid summary."""
