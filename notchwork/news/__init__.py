"""Sentiment, topics and coverage of news articles."""
