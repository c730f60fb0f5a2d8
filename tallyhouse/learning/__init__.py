"""ML models trained on the star schema. Predictive models use only orders before a cutoff date."""
