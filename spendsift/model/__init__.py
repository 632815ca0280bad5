"""Classification and taxonomy induction with a caller-supplied language model."""
