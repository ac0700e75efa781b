"""Machine learning models trained on historical trips to score later ones."""
