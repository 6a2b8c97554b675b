"""Domain-agnostic DataFrame operators, parameterized by key, date and measure columns."""
