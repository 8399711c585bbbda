"""Prediction, imputation and segmentation models trained on the registry."""
