"""Readers for the stored post, feed, profile, model and annotation tables."""
