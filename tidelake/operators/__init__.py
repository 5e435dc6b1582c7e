"""operators of tidelake."""
