"""DataFrame-to-DataFrame transformations that work on input from any Spark source."""
