"""Jobs: compositions of operators that read tables, write stores and report."""
