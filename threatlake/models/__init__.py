"""Models trained on the store, for classification tasks that keyword matching cannot handle."""
