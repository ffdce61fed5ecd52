"""The loan-book pipeline: silver cleaning, labels, features, layer jobs, reports and model."""
