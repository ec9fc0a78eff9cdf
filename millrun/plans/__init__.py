"""Table-level jobs composed from the operators: cleaning, analyses, reports and refreshes."""
