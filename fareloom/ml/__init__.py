"""Prediction and segmentation models trained on warehouse data.

Each job saves its model artifacts and evaluation metrics under ``output``. No sampling or seeding
depends on input partitioning or row order, so the same rows produce the same predictions.
"""
