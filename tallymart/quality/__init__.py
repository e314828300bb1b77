"""Data quality audits that explain dropped, duplicated or split rows in the model and reports."""
