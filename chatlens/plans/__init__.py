"""End-to-end batch jobs that read input paths and write tables and reports."""
