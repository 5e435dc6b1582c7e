"""sources of tidelake."""
