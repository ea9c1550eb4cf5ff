"""Tests for the matchform library."""
