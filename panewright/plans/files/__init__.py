"""Jobs that process exported text files."""
