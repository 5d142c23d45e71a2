"""Column expressions shared by the operators: decoding, parsing, IDs, numbers."""
