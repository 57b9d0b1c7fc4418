"""Reusable operators: joins, top-n, row index, sampling, aggregates, graphs."""
