"""Per-row column expressions: safe parsing of sensor text."""
