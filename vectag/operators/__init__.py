"""Table-level jobs: assignment, training, statistics, sampling, search and voting."""
