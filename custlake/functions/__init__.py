"""Column helpers shared by the operators: exact money, UTC time, text and ranking."""
