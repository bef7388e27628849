"""Table layouts that enable data skipping for date-range queries, with scan benchmarks."""
