"""Data quality checks that report invalid data without modifying it."""
