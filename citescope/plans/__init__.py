"""Query plan utilities shared by the operators: staging, skew-safe joins, row numbering and connected components."""
