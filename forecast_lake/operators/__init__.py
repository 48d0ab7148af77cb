"""General-purpose DataFrame operators that give exact results under heavy key skew."""
