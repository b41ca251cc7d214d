"""The sentiment classifier and other models trained on review text."""
