"""Query plan building blocks shared by the operators: scratch tables, supersteps, skew-safe joins and ordering."""
