"""Machine learning models. Where ground truth exists, actuals are returned with the predictions."""
