"""Audit operators: plain ``DataFrame -> DataFrame`` functions."""
