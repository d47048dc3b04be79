"""Runnable jobs over a folder of raw tables."""
