"""Reusable DataFrame operators: deduplication, positional numbering, sampling, set
operations, graph steps, iterative clustering and statistical tests."""
