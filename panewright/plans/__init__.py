"""Built-in jobs. Each is a function that takes a Spark session and a data directory."""
