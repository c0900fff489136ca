"""Tests for the corpus operators. All texts, chat turns and corrupted files in them are synthetic."""
