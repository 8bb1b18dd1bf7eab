"""Building blocks for query plans: staging, hot-key joins, ranking and running totals."""
