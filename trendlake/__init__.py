"""Batch and streaming jobs that build an analytics data lake from daily trending-video charts."""

__version__ = "0.1.0"
