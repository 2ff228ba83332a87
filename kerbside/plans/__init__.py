"""End-to-end batch jobs. Each reads, transforms and writes the given paths and is safe to rerun."""
