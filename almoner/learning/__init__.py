"""Prediction and recommendation models trained on the tables.

Feature engineering, training and inference run in Spark. Only model parameters are collected to the
driver, and their number does not grow with the data.
"""
