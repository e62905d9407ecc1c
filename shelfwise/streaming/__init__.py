"""Continuous loads and live reports over a feed that keeps arriving."""
