"""DataFrame operators: windows, sequences, analytics, patterns, pooling, latency."""
