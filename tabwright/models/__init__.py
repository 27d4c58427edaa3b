"""Supervised models. Training data stays on the executors; only aggregates and parameters are collected."""
