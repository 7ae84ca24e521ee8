"""DataFrame-to-DataFrame building blocks of the screening and scoring jobs."""
