"""Statistical testing and prediction jobs. Evaluation data is always held out from training."""
