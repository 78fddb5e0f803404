"""Features, fare models, evaluation and scoring with Spark MLlib."""
