"""fareflow: fare-data ingestion, cleaning, analytics and price models on Spark."""

__version__ = "0.1.0"
