"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own interface and the job that applies
it to the tables of a data folder.
"""
