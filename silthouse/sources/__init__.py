"""Data sources and storage: source systems, bronze files and tables."""
