"""Column expressions shared by the jobs: conversions, labels, sampling, addresses."""
