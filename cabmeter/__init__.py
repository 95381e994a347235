"""cabmeter: Spark jobs that clean taxi trip records, profile them, train and
evaluate a long-trip classifier and score new trip requests."""

__version__ = "0.1.0"
