"""Tests for zonewright."""
