"""Tests for the civiclake package."""
