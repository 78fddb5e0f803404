"""Named jobs: each takes a session and the folder of fare tables and returns a DataFrame."""
