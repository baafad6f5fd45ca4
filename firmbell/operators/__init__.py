"""DataFrame operators that Spark does not provide. Each stays parallel under heavy key skew."""
