"""End-to-end jobs that take input and output paths, write their results and log progress."""
