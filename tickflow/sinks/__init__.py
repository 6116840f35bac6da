"""Where results go: message topics or folders, and keyed tables."""
