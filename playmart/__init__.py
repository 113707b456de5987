"""A star-schema warehouse of music plays, loaded from JSON logs and analysed with PySpark."""

__version__ = "0.1.0"
