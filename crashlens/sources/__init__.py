"""Reading crash extracts and storing results."""
