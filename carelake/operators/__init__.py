"""DataFrame operators: cleaning, marts, sequences, features, risk, evaluation,
privacy transforms and data-quality checks."""
