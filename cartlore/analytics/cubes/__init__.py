"""Sales by category, country and month, with subtotals."""
