"""functions of tidelake."""
