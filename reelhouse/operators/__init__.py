"""Reusable relational steps built from DataFrame operators."""
