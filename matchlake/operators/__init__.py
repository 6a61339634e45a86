"""Operators: DataFrame-to-DataFrame functions of the model."""
