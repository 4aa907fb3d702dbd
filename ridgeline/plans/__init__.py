"""One module per job family. Each exposes DataFrame-to-DataFrame jobs and
``run_*`` functions that apply them to a folder of Parquet tables."""
