"""Scores and predictions learned from the listening history."""
