"""News-feed loading, warehousing and analytics on Apache Spark."""
