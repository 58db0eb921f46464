"""Price models: training, evaluation, persistence, inference and explainability."""
