"""Jobs composed from the operators: queries, writing jobs and reports."""
