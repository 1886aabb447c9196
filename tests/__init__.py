"""Test suite for shelfcast."""
