"""DataFrame -> DataFrame operators of the warehouse, learner and decisions."""
