"""streaming of tidelake."""
