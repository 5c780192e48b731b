"""Column functions for reading playlist pages and formatting results."""
