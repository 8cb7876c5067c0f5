"""Column expressions shared by the jobs: normalisation, money, time, text and distance."""
