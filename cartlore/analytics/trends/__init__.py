"""Time series analysis of sales."""
