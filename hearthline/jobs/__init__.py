"""End-to-end jobs, from input files to stored results. Rerunning a job overwrites its results."""
