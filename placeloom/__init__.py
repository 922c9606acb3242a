"""Transform a knowledge graph of places into clean, typed tables with Spark."""

__version__ = "0.1.0"
