"""DataFrame operators: build steps and the join and sort utilities they use."""
