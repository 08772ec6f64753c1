"""Listing-price analytics on Spark.

Reads scraped laptop listings, cleans European-format prices, reads product
specifications from titles, resolves the same product across shops and days,
and answers price questions, all as DataFrame operators.
"""

__version__ = "0.1.0"
