"""Table schemas, text sources and text sinks."""
