"""Batch jobs that load exports into staging and staging into the normalized model."""
