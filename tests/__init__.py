"""Tests for the library. All rows they build are synthetic."""
