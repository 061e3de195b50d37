"""Column helpers, ranking and distribution tails shared by the operators."""
