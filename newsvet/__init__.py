"""Headline fact-checking, title search and topic modelling on Spark."""

__version__ = "0.1.0"
