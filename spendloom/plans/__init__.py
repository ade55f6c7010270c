"""End-to-end batch jobs that write to the store."""
