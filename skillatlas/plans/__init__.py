"""Query plan utilities for scalable, skew-resistant joins, rankings and iterative algorithms."""
