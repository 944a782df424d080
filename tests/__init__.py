"""Tests for the roadtally library."""
