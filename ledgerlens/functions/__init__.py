"""Column expressions shared by the operators: exact money, text forms, ranks, as-of lookups."""
