"""Spark jobs for bidirectional sync between a movie document store and its warehouse."""

__version__ = "0.1.0"
