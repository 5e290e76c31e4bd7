"""Readers and writers: table folders, raw exports, workbooks, layer CSV files."""
