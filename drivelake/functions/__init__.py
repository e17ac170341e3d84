"""Column expressions used by the silver, gold and analysis plans."""
