"""Batch jobs that create, load, cluster, refresh and publish tables.

Each job can be interrupted at any point and safely rerun. The ``*_query`` functions take an optional
``output_dir``, which defaults to a scratch directory that lasts until the application ends.
"""
