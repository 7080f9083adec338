"""Pipelines: declared steps between layer tables, real runs and dry runs."""
