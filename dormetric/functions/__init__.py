"""Column expressions shared by the jobs: the clock, month arithmetic and text rules."""
