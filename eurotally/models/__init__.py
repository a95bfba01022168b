"""Models for imputing missing values in the feed and detecting anomalies."""
