"""Input tables, their typed loads, and file sources and sinks."""
