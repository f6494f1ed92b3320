"""Readers of block documents, node replies and the stored chain tables."""
