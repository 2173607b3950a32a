"""cohortix: customer analytics as Spark jobs.

Turns invoice lines, subscriber records, daily store sales and campaign
outcomes into growth and retention metrics, RFM segments, lifetime-value
tiers, next-purchase and churn predictions, sales forecasts and campaign
uplift reports.  Every job is a DataFrame plan that Spark runs distributed.
"""

__version__ = "0.1.0"
