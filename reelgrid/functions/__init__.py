"""Column expressions shared by readers and jobs: parsing checks, casts, decoding."""
