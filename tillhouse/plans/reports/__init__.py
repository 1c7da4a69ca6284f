"""Business reports over the sales archive."""
