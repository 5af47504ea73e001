"""Transit reliability analytics on Spark, based on arrival forecast drift."""

__version__ = "0.1.0"
