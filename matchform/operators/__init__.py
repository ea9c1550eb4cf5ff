"""Batch jobs on matches, weather and player histories."""
