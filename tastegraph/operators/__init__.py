"""DataFrame-to-DataFrame operators over the listening tables."""
