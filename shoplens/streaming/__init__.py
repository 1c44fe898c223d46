"""Structured Streaming jobs over the at-least-once event feed (see :mod:`shoplens.streaming.feed`)."""
