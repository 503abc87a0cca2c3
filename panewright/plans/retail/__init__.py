"""Sales analytics jobs for a retail chain."""
