"""Domain-independent DataFrame operators that maintain parallelism under heavy key skew."""
