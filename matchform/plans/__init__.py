"""Restartable multi-step jobs that keep persisted tables up to date."""
