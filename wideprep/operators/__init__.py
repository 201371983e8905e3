"""Profiling, column-selection and feature-vector operators."""
