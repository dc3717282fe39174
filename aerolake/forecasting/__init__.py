"""Monthly demand forecasting for any number of time series in parallel.

Spark counts flights, fills missing months, tests each series for seasonality and trend, and pairs
it with every applicable model spec. Tasks fit these candidates in batches. Spark then selects the
best spec for each series by AICc, and builds and scores the forecasts.
"""
