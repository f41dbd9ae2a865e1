"""Report plans that compose operators over a table root, and batch jobs that write their outputs."""
