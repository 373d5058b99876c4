"""reviewmart: a Spark-native warehouse and analytics library for local-business
review data (businesses, check-ins, users, reviews and tips)."""

__version__ = "0.1.0"
