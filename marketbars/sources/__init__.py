"""Readers and writers for downloads, archives, published tables and logs."""
