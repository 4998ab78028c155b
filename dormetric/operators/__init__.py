"""Reusable relational building blocks: interval sweeps and overlap joins,
skew-safe dense numbering, connected components and matching."""
