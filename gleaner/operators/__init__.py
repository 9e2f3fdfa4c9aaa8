"""DataFrame operators: counts, profiles, sampling, encoders, mixtures, pseudo-labels, classifier and metrics."""
