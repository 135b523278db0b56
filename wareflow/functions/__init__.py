"""Column expressions shared by the jobs: rounding, ratios, hashing, scores."""
