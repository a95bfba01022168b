"""Data quality checks that statements are internally consistent and meet the reports' assumptions."""
