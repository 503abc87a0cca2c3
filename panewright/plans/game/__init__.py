"""Jobs that process battle events from a mobile game."""
