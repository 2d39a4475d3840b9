"""Volume models: training, storage, scoring and evaluation."""
