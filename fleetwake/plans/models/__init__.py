"""Models trained on the stored positions."""
