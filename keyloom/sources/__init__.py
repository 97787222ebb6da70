"""I/O for typed files, text exports, catalog tables, and output and scratch folders."""
