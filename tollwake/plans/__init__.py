"""Batch jobs that maintain the lakehouse layers. Each reads only persisted upstream output."""
