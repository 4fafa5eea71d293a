"""Zone-level jobs and per-query runs over a source directory."""
