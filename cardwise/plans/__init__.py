"""Query plans: each report and job as a function of (spark, folder of delivered tables)."""
