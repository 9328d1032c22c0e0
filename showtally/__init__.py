"""Spark jobs for a video-subscription service and its report-writing assistant."""

__version__ = "0.1.0"
