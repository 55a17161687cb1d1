"""Validated loading and sales analytics for an online shop, on Apache Spark."""
