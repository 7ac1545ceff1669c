"""Reading the raw extracts and keeping versioned model tables."""
