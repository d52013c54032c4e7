"""Generic DataFrame operators, independent of the taxi and weather domains."""
