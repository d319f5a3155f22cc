"""Query plans: one function per job, taking (spark, folder of input tables)."""
