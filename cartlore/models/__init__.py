"""Models trained on the sales history, as alternatives to the rule-based reports.

Predictive models take a ``cutoff`` date and use only data from before it. If the tables extend
past the cutoff, the actual outcome is returned alongside the prediction.
"""
