"""Column expressions for strict JSON parsing, path keys, UTC dates and numeric predicates."""
