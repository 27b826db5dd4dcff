"""Spark jobs for the manually maintained records of a laboratory animal colony."""

__version__ = "0.1.0"
