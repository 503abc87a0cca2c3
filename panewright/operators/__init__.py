"""Reusable DataFrame transformations, independent of storage and game-specific logic."""
