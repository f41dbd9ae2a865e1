"""Structured Streaming jobs over the player event feed and the change-request feed."""
