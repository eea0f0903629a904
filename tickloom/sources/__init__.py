"""Data sources and sinks: input tables, topics, stored tables, databases and receivers."""
