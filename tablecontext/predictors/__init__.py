"""The NumPy arithmetic that a task applies to one batch of rows and one context."""
