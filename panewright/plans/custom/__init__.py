"""Jobs that apply user-supplied functions or read a user-supplied table."""
