"""Schema definitions, readers, and sinks that publish atomically."""
