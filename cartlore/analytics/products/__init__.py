"""Product revenue, ranking and affinity analytics."""
