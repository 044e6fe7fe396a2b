"""Tests of rosterflow."""
