"""Build, test, publish and analyse a property-sales warehouse with PySpark."""

__version__ = "0.1.0"
