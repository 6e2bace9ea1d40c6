"""Session settings, shared scratch space and small files."""
