"""Reading the gradebook tables and request logs, and writing versioned results."""
