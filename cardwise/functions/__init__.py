"""Column expressions used inside the operators: cleaning, parsing, exact rounding, bins."""
