"""Cohort analyses of customer acquisition, retention and churn."""
