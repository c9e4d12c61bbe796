"""Generic DataFrame operators designed to handle skewed keys."""
