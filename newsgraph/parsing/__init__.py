"""Parsers that convert raw feed and codebook lines into typed tables."""
