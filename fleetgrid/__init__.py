"""Public-transport telemetry analytics on Spark.

Typed vehicle feeds become hexagon-grid analytics: where vehicles are, how late
they run, which way they move, where their trips end, emergency stops, ride
pooling and feed profiling. Every operator is a DataFrame function; the same
logic runs on stored history and, for the streaming jobs, on Structured
Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
