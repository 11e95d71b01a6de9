"""Multi-table jobs: the raw-layer load, the mart rebuild, the full refresh, and the table store they write to."""
