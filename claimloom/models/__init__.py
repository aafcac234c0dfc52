"""Risk, pricing and command volume models that train on historical data and score later data."""
