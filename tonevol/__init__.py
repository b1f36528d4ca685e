"""Spark jobs that measure how the tone of news and social posts relates to market volatility.

``functions`` contains column expressions, ``sources`` contains readers and writers, and
``operators`` contains DataFrame transformations. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
