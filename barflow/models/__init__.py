"""Models trained on prices and watchlists."""
