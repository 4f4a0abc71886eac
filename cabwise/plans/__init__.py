"""Report tables of the study and the jobs that run them from raw tables."""
