"""Column expressions shared by the operators: time literals, trimming,
exact rounding, keyword rules, quiet hours and duration text."""
