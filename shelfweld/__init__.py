"""Data cleaning, record linkage and data fusion on Apache Spark for book catalogs with no common join key."""

__version__ = "0.1.0"
