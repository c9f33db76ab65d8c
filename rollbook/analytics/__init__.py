"""Analyses of attendance, scores and roster history that go beyond the gold tables."""
