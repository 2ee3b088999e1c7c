"""Column expressions shared by the operators (flags, IP parsing, masking, text terms)."""
