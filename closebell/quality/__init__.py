"""Declarative quality rules that run on any DataFrame."""
