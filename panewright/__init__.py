"""Windowed analytics on message streams and their archives, built on PySpark."""

__version__ = "0.1.0"
