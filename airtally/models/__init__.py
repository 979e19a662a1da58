"""Statistical and machine learning models. Every pass over the data runs as a Spark job."""
