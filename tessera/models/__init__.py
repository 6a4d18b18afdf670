"""Spark ML workflows: least squares with inference, backward elimination, income-class
features and logistic regression, k-means segmentation and silhouette sweeps."""
