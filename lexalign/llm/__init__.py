"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and the job that applies it to the
tables of a data folder.
"""
