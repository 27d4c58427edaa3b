"""Evaluation metrics for prediction tables. ``by`` lists the grouping columns, such as model and split."""
