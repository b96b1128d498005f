"""Hashtag trend analytics over short posts ("statuses"), as Spark batch and streaming jobs."""

__version__ = "0.1.0"
