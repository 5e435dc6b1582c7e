"""plans of tidelake."""
