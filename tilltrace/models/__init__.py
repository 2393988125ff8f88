"""Machine learning models. Features are built in Spark and models are scored as column expressions."""
