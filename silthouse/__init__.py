"""Incremental warehouse loading, change history and reporting on stock PySpark."""
