"""Column expressions: the missing-cell rule, text-to-number rules, keyed randomness, array helpers."""
