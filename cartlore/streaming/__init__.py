"""Structured Streaming jobs that incrementally update tables as orders and order lines arrive.

None of them sets a watermark, so late data is never dropped. Results do not depend on arrival order
or micro-batch boundaries.
"""
