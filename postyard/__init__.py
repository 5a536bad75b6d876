"""Validate, archive, clean, load and analyse social-media posts on Spark."""

__version__ = "0.1.0"
