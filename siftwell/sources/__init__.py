"""Readers and writers: table folders, the warehouse, CSV files and rule tables."""
