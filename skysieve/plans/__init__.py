"""Whole jobs: read the landed tables from a folder, write their outputs, return a result.

Each job takes the folder holding the landed Parquet tables. Tables a job
must keep (catalogs, quarantines, candidates, events, models) go to a fresh
run folder under the session's ``spark.checkpoint.dir`` unless the caller
names one, and results are read back from what was written, which also cuts
the lineage for whatever runs next.
"""
