"""The staging model and the seasonal, growth and deal-size marts."""
