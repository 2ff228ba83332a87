"""Readers and writers for the feed, stores, operator names file and route catalog."""
