"""Models trained on the sales archive, with predictions reported alongside actual outcomes."""
