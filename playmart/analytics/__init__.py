"""Analytics reports on listening activity and app usage."""
