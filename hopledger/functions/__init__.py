"""Column expressions shared by the jobs: money, dates, flags and geography."""
