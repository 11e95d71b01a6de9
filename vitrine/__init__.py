"""Marketplace analytics on Spark.

Loads the nine feeds of an online marketplace (orders, items, payments, reviews, customers, sellers, products,
categories and geolocation), validates and deduplicates them into a raw layer, and derives data marts and reports:
sales trends, cohort retention, RFM segmentation, order funnels, category performance, unit economics and delivery
satisfaction. Every operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
