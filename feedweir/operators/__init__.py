"""Domain-agnostic DataFrame operators, parameterized by keys, columns and limits."""
