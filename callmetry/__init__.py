"""Analytics for the call logs of an AI model inference API."""

__version__ = "0.1.0"
