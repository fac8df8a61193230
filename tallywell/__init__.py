"""Product analytics on PySpark: marts, alerts, cohorts, funnels, A/B tests and market studies."""

__version__ = "0.1.0"
