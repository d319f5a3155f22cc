"""Column expressions shared by the jobs: error bins, calendar parts, units."""
