"""Whole jobs built from the operators, with their report sinks."""
