"""Load, normalize and analyze a registry of medical studies on Spark."""
