"""Land, cleanse, serve and analyse job postings with Apache Spark."""

__version__ = "0.1.0"
