"""Emergency-department wait-time reporting on Spark, from raw extracts to dashboard metrics."""

__version__ = "0.1.0"
