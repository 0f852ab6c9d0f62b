"""Build, publish and analyse text-to-ontology mapping sets with Spark."""

__version__ = "0.1.0"
