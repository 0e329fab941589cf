"""Reports and chart data, built from the rounded values in curated tables rather than raw calls.

CSAT is the customer satisfaction score, from 1 to 5, that a customer gives a call.
"""
