"""Audience analytics: activity, rankings, timelines, related titles and approximate metrics."""
