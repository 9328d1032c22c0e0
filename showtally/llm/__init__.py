"""Operators that turn crawled pages and documents into training data for language models."""

from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
