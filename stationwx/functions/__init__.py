"""Column expressions shared by the jobs: calendar keys, exact sums, geometry, kernels, parsing."""
