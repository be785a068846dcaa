"""The sales domain: rules, cleaning, the product catalog, metrics, models and reports."""
