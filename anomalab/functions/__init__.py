"""Column expressions shared by the jobs: label cleaning, number parsing, keyed hashing."""
