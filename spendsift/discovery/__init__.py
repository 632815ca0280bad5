"""Long-tail classification and misclassification detection without language model calls."""
