"""Disaster response messages and their labels for needs, damage and hazards."""
