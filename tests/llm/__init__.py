"""Tests for the corpus operators. All texts, addresses and insults in the test data are synthetic."""
