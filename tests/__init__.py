"""Tests for the claimloom library."""
