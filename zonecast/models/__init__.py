"""Statistical models over the forecast and response history."""
