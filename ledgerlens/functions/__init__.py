"""Column-level building blocks: periods, series shapes and key predicates."""
