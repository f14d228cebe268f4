"""Generic DataFrame operators, parameterised by keys, sort orders and rules, with no yield-specific logic."""
