"""DataFrame-to-DataFrame operators over documents and chain tables."""
