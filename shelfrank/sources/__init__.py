"""I/O for tables, text files, streams and scratch space."""
