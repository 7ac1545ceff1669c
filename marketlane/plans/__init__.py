"""The model graph, the warehouse runs and the session settings the jobs assume."""
