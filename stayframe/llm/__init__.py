"""Text, vector and dialogue operators for preparing model training data."""
