"""Feed health reports: provider calls, topic logs, lateness and stored data."""
