"""Complete jobs: each reads source tables from a folder and returns a result DataFrame."""
