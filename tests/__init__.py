"""Tests for the tallystream library."""
