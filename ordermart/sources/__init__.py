"""Readers and writers for landing directories, feed archives, stored tables and the catalog."""
