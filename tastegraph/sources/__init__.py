"""Readers, loaders, exports and stage tables."""
