"""Forecasting, decomposition and machine learning models, fitted per series or across all series."""
