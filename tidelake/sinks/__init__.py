"""sinks of tidelake."""
