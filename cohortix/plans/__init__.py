"""Analytics plans: growth, RFM, lifetime value, next purchase, churn, forecasting and campaigns."""
