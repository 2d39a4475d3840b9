"""Long-running streaming jobs. Each stores its checkpoint alongside its output and resumes after a restart."""
