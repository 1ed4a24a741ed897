"""Readers and writers for raw monthly files, the zone lookup and the published tables."""
