"""Readers that turn tables, delimited files, JSON dumps and dropped files into DataFrames."""
