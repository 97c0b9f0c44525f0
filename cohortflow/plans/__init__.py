"""Jobs composed from the operators: the study, its building blocks, reports and refreshes."""
