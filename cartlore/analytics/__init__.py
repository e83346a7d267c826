"""Reports over the stored tables, grouped by subject.

A ``.sql`` file next to a module holds the equivalent DuckDB query; the tests compare the two results.
"""
