"""Multi-step jobs composed from the operators: build, train, score, publish."""
