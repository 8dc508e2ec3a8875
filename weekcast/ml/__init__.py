"""Models, encodings, splits and scores on Spark MLlib and DataFrame aggregates."""
