"""The six regression model families and their hyperparameter tuning."""
