"""Data sources and sinks: feeds, table exports, databases and the warehouse."""
