"""Column functions: payload decoding, JSON field access, time text and metrics."""
